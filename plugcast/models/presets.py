"""Preset learners and model selection configurations used by the jobs."""

from plugcast.models.boosting import Boosting
from plugcast.models.comparison import Contest
from plugcast.models.lasso import Lasso
from plugcast.models.ridge import Ridge

# Regularization strengths and boosting hyperparameters.
RIDGE = Ridge(penalty=15)
STUDY_RIDGE = Ridge(penalty=10)
DEMAND_LASSO = Lasso(penalty=0.0005)
ENERGY_LASSO = Lasso(penalty=0.001)
BOOSTED_SQUARED = Boosting(
    "squared",
    learning_rate=0.04,
    max_trees=500,
    max_depth=8,
    max_leaves=31,
    min_leaf_rows=30,
)
BOOSTED_POISSON = Boosting(
    "poisson",
    learning_rate=0.04,
    max_trees=500,
    max_depth=8,
    max_leaves=31,
    min_leaf_rows=30,
)
BOOSTED_WIDE = Boosting(
    "squared",
    learning_rate=0.03,
    max_trees=900,
    max_leaves=63,
    min_leaf_rows=35,
    l2=1.0,
)
BOOSTED_SHALLOW = Boosting(
    "squared", learning_rate=0.04, max_trees=450, max_depth=7, max_leaves=64
)
FEATURE_SELECTOR = Boosting(
    "poisson",
    learning_rate=0.05,
    max_trees=260,
    max_depth=8,
    max_leaves=31,
    min_leaf_rows=40,
)

PRODUCTION_MODEL_SELECTION = Contest(
    {
        "boosted_poisson": BOOSTED_POISSON,
        "boosted_squared": BOOSTED_SQUARED,
        "ridge": RIDGE,
    },
    fold_cap=3,
)
DEMAND_MODEL_SELECTION = Contest(
    {
        "ridge": STUDY_RIDGE,
        "lasso": DEMAND_LASSO,
        "boosted_squared": BOOSTED_SQUARED,
        "boosted_wide": BOOSTED_WIDE,
    },
    fold_cap=5,
    strict=True,
    capped=True,
    blend=("boosted_squared", "boosted_wide"),
)
ENERGY_MODEL_SELECTION = Contest(
    {
        "ridge": STUDY_RIDGE,
        "lasso": ENERGY_LASSO,
        "boosted_squared": BOOSTED_SQUARED,
        "boosted_shallow": BOOSTED_SHALLOW,
    },
    fold_cap=5,
    strict=True,
)

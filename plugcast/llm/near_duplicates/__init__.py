"""Near-duplicate detection using a chosen-path similarity join over MinHash signatures.

`shingles` computes MinHash sketches, `chosen_path` generates candidate groups, `crowds` prunes large groups,
`confirming` verifies candidates against their full shingle sets, and `components` computes connected components
from the verified links. `groups` orchestrates these stages.
"""

import random
import textwrap

import numpy as np
import pytest

from plugcast.llm import queries
from plugcast.llm.alignment import align
from plugcast.llm.license_templates import LICENSE_TEXTS, TEMPLATES
from plugcast.llm.licenses import GRAM, WINNOW, scan_licenses, winnow
from plugcast.sources.tables import read_table
from tests.llm.samples import make_corpus, random_text, collect_sorted_rows


def scan_license_matches(spark, texts: list[str], **options) -> list[list[dict]]:
    return [
        row["licenses"]
        for row in collect_sorted_rows(
            scan_licenses(make_corpus(spark, texts), **options)
        )
    ]


@pytest.mark.parametrize("seed", range(10))
def test_wide_band_alignment_matches_full_smith_waterman(seed):
    rng = random.Random(seed)
    template = rng.choices("abcd", k=15)
    words = rng.choices("abcd", k=30)
    scores = np.zeros((16, 31), int)
    for i, j in np.ndindex(15, 30):
        diagonal_score = scores[i, j] + (2 if template[i] == words[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    assert align(template, words, -15, 30).score == scores.max()


def test_winnowing_selects_fingerprint_in_every_window():
    positions = winnow(random_text(0, 300).split())
    assert len(positions) < 200
    assert all(
        positions & set(range(start, start + WINNOW))
        for start in range(300 - GRAM - WINNOW + 2)
    )


def test_detects_every_template_with_correct_id_and_span(spark):
    prefix = f"İ😀 {random_text(0, 40)}\n"
    for (license_id, text), matches in zip(
        TEMPLATES,
        scan_license_matches(spark, [f"{prefix}{text} end" for _, text in TEMPLATES]),
    ):
        end = len(prefix + text.rstrip("./"))
        assert matches == [
            {
                "license_id": license_id,
                "coverage": 1.0,
                "start": len(prefix),
                "end": end,
            }
        ]


def test_coverage_of_rewrapped_edited_partial_and_repeated_texts(spark):
    text = LICENSE_TEXTS["MIT"]
    commented = textwrap.indent(textwrap.fill(text.upper(), 50), " * ")
    edited = text.replace("free of charge", "gratis").replace(
        "any person", "any natural or legal person"
    )
    num_words = len(text.replace("/", " ").split())
    truncated = text.rsplit(maxsplit=20)[0]
    texts = [
        commented,
        edited,
        truncated,
        text[:150],
        f"{text}\n{text}",
        "Licensed under CC BY-NC 3.0",
        random_text(0, 99),
    ]
    coverages = [
        [match["coverage"] for match in matches]
        for matches in scan_license_matches(spark, texts)
    ]
    assert coverages == [
        [1],
        [(num_words - 3) / num_words],
        [(num_words - 20) / num_words],
        [],
        [1, 1],
        [],
        [],
    ]


def test_coverage_is_relative_to_full_license_text(spark):
    endings = {
        "MIT": "OTHER DEALINGS IN THE SOFTWARE",
        "BSD-2-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "BSD-3-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "ISC": "PERFORMANCE OF THIS SOFTWARE",
        "Unlicense": "unlicense.org",
    }
    grant = LICENSE_TEXTS["MIT"].split(" THE SOFTWARE IS PROVIDED")[0]
    *full_matches, [partial_match] = scan_license_matches(
        spark, [*(LICENSE_TEXTS[name] for name in endings), grant]
    )
    for (name, ending), [match] in zip(endings.items(), full_matches):
        assert match["license_id"] == name and LICENSE_TEXTS[name][
            : match["end"]
        ].endswith(ending)
    assert (
        partial_match["license_id"] == "MIT" and 0.5 < partial_match["coverage"] < 0.6
    )


def test_notice_requires_name_and_version_but_not_filler_words(spark):
    notices = {
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "Released under MIT License": ["MIT"],
        "Distributed under the terms of the GNU General Public Licence v3": ["GPL-3.0"],
        "Licensed under the GNU Lesser General Public License 3": ["LGPL-3.0"],
        "Licensed under the Apache License 1.1": [],
        "Released under the License": [],
    }
    assert [
        [match["license_id"] for match in matches]
        for matches in scan_license_matches(spark, [*notices])
    ] == [*notices.values()]


def test_custom_templates_break_ties_by_order(spark):
    templates = [("first", "shared words here"), ("second", "Shared words, here")]
    assert [
        match["license_id"]
        for match in scan_license_matches(
            spark, ["shared words here"], templates=templates
        )[0]
    ] == ["first"]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(make_corpus(spark, []), [("short", "too short")])


def test_query_matches_substring_search(spark, data_dir):
    texts = [
        row["text"].lower()
        for row in collect_sorted_rows(read_table(spark, data_dir, "documents"))
    ]
    expected = [
        ",".join(sorted({name for name, notice in TEMPLATES if notice.lower() in text}))
        for text in texts
    ]
    assert any(expected)
    assert [
        row["license_ids"]
        for row in collect_sorted_rows(queries.license_matches(spark, data_dir))
    ] == expected

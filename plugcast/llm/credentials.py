"""Secret scanning that links related credential parts, using only built-in Spark functions.

Strong detectors identify credentials by pattern alone. Weak matches, such as a username, a random-looking token
or a host, are reported only when a complementary part occurs nearby in the same scope.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from plugcast.llm.documents import document_key, let
from plugcast.runtime import checkpoint

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A rule that matches `value` preceded by `context`.

    Both are Java regular expressions without capturing groups. Matches are found left to right without overlaps,
    then values shorter than `min_length` are dropped. The span covers only the value; the full match also
    includes the context.
    """

    kind: str
    role: str | None
    value: str
    context: str = ""
    min_length: int = 1
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*+(?::[0-9]{2,5})?"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_KEY_CHARACTER}*?{char_class})" for char_class in ("[0-9]", "[A-Z]", "[a-z]")
)

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        "[A-Za-z0-9+/_.=-]+",
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}",
        8,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}"),
    Detector("hex", SECRET, "[0-9a-f]{32,}"),
)
WEAK_DETECTORS = (
    Detector(
        "account",
        IDENTIFIER,
        "[A-Za-z0-9_.@-]+",
        f"(?i:user(?:_?name)?|login|(?:client|app|key|account|tenant)_?s?id){_ASSIGNMENT_PATTERN}|://(?=[A-Za-z0-9_.-]++:[^\\s/@]++@)",
        min_length=3,
        weak=True,
    ),
    Detector(
        "passphrase",
        SECRET,
        r"""[^\s"',;@]+""",
        f"(?i:pass(?:word|wd|phrase)?|pwd|secret(?:_access)?(?:_?key)?){_ASSIGNMENT_PATTERN}|://[A-Za-z0-9_.-]++:(?=[^\\s/@]++@)",
        min_length=4,
        weak=True,
    ),
    Detector(
        "random",
        SECRET,
        f"{_KEY_CHARACTER}++={{0,2}}",
        f"(?<!{_KEY_CHARACTER})(?<![.:])(?={_KEY_CHARACTER}{{24}}){_MIXED_CHARS_LOOKAHEAD}",
        weak=True,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        _HOST_PATTERN,
        rf"://(?:[^\s/@]++@)?|(?i:host|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w++://)",
        4,
        True,
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

# A blank line, a [section] heading or a --- separator starts a new scope.
_SCOPE_BREAK = Detector("scope_break", None, r"\n(?=[ \t\r]*+\n|\[[^\]\n]++\]|---)")

# DuckDB reference query for the per-document counts and SHA-256 digest of the strong spans.
STRONG_SPANS_SQL = r"""
WITH detectors(kind, place, pattern, min_length) AS (VALUES
    ('assign', 0, '(?:password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)', 8),
    ('access', 1, '(AKIA[A-Z0-9]+)', 16),
    ('hex', 2, '([0-9a-f]{32,})', 32)
), subjects AS (
    SELECT doc_id, unnest([0, 1, 2]) AS place,
           unnest([translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), text, text]) AS body
    FROM documents
), matched AS (
    SELECT *, regexp_extract_all(body, '(?s).*?' || pattern) AS stretches,
           regexp_extract_all(body, pattern) AS matches, regexp_extract_all(body, pattern, 1) AS found
    FROM subjects JOIN detectors USING (place)
), spans AS (
    SELECT *, sum(length(stretch)) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop
    FROM (SELECT doc_id, kind, place, min_length, unnest(stretches) AS stretch, length(unnest(found)) AS size,
                 length(unnest(matches)) AS width, unnest(range(len(found))) AS number FROM matched)
    QUALIFY size >= min_length
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign, count(*) FILTER (kind = 'access') AS n_access,
       count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(string_agg(kind || ':' || (stop - width) || ':' || stop, ',' ORDER BY stop - width, place), ''))
           AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""


def scan_credentials(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 300
) -> DataFrame:
    """Scan for credentials and return `doc_id` and `spans` for each input row.

    A span has `start` and `end` (code points, end exclusive), `kind`, `role`, `weak` and `linked`. It is linked
    if a non-overlapping complementary span occurs in the same scope, at most `reach` characters away: a secret
    complements an identifier or an endpoint, and vice versa. Strong spans are always reported. Weak spans are
    reported if linked, unless they duplicate a strong span. Spans are sorted by start, with ties broken by the
    order of `detectors`. `match_start` is the offset of the full match, including context such as `token = `.

    Null or empty text has no spans. Duplicate rows and null IDs are preserved, other columns are dropped, and
    empty input returns no rows. Only spans and keys are shuffled, never the text.
    """
    spans_df = checkpoint(_detect_spans(docs, detectors))
    linked_df = _link_nearby_spans(spans_df, reach).withColumn("linked", lit(True))
    reported_df = spans_df.join(
        linked_df, ["document", "start", "detector"], "left"
    ).where(~col("weak") | col("linked"))
    is_linked = col("linked").isNotNull().alias("linked")
    span = struct("start", "end", "kind", "role", "weak", is_linked, "match_start")
    sorted_spans = sort_array(
        collect_list(struct("start", "detector", span.alias("span")))
    )["span"]
    doc_spans_df = reported_df.groupBy("document").agg(sorted_spans.alias("spans"))
    joined_df = docs.select("doc_id", document_key()).join(
        doc_spans_df, "document", "left"
    )
    return joined_df.select("doc_id", coalesce("spans", array()).alias("spans"))


def _extract_matches(detector: Detector, number: int) -> Column:
    """Return each match's full length, value length and end offset relative to the end of the previous match."""
    pattern = f"(?:{detector.context})({detector.value})"

    def build_match_structs(values: Column) -> Column:
        segments = regexp_extract_all("text", lit(rf"\G(?s:.*?){pattern}"), 0)
        full_matches = (
            regexp_extract_all("text", lit(pattern), 0) if detector.context else values
        )
        length_pairs = zip_with(
            segments,
            full_matches,
            lambda segment, match: array(length(segment), length(match)),
        )
        return transform(
            when(size(values) > 0, length_pairs).otherwise(array()),
            lambda pair, i: struct(
                lit(number).alias("detector"),
                i.alias("ordinal"),
                pair[0].alias("advance"),
                pair[1].alias("match_length"),
                length(values[i]).alias("length"),
            ),
        )

    return let(regexp_extract_all("text", lit(pattern), 1), build_match_structs)


def _detect_spans(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return all strong spans and weak candidate spans, each with its scope index."""

    def get_detector_attr(name: str) -> Column:
        return array(
            *(lit(getattr(detector, name)) for detector in (*detectors, _SCOPE_BREAK))
        )[col("detector")]

    all_matches = let(
        concat(
            *(
                _extract_matches(detector, index)
                for index, detector in enumerate(detectors)
            )
        ),
        lambda matches: when(
            size(matches) > 0,
            concat(matches, _extract_matches(_SCOPE_BREAK, len(detectors))),
        ),
    )
    doc_window = Window.partitionBy("document")
    end_offset = F.sum("advance").over(
        Window.partitionBy("document", "detector").orderBy("ordinal")
    )
    all_weak = bool_and("weak").over(Window.partitionBy("document", "start", "end"))
    return (
        docs.select(document_key(), "text")
        .select("document", inline(all_matches))
        .repartition("document")
        .distinct()
        .withColumn("end", end_offset)
        .where(col("length") >= get_detector_attr("min_length"))
        .withColumns(
            {"start": col("end") - col("length")}
            | {n: get_detector_attr(n) for n in ("kind", "role", "weak")}
        )
        .withColumn(
            "scope", count_if(col("role").isNull()).over(doc_window.orderBy("start"))
        )
        .withColumn("is_new", all_weak | ~col("weak"))
        .where(col("role").isNotNull() & col("is_new"))
        .withColumn("match_start", col("end") - col("match_length"))
        .select(
            "document",
            "scope",
            "start",
            "end",
            "detector",
            "kind",
            "role",
            "weak",
            "match_start",
        )
    )


def _link_nearby_spans(spans_df: DataFrame, reach: int) -> DataFrame:
    """Return the keys of spans that have a complementary span within `reach` characters in the same scope.

    The range join runs as an equi-join on bins of `reach` characters, so only nearby spans are compared.
    """

    def explode_bins(margin: int) -> DataFrame:
        first_bin, last_bin = (
            floor(offset / max(reach, 1))
            for offset in (col("start") - margin, col("end") + margin)
        )
        return spans_df.withColumn("cell", explode(sequence(first_bin, last_bin)))

    is_secret = col("role") == SECRET
    left_df = explode_bins(reach).withColumn("wants_secret", ~is_secret)
    right_df = explode_bins(0).select(
        "document",
        "scope",
        "cell",
        is_secret.alias("wants_secret"),
        struct("start", "end").alias("other"),
    )
    gap = greatest(col("other.start") - col("end"), col("start") - col("other.end"))
    key_conditions = [
        col(f"seeker.{key}") == col(f"offer.{key}")
        for key in ("document", "scope", "cell", "wants_secret")
    ]
    linked_df = left_df.alias("seeker").join(
        right_df.alias("offer"), [*key_conditions, gap.between(0, reach)], "left_semi"
    )
    return linked_df.select("document", "start", "detector").distinct()

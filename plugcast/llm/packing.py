"""Pack document chunks into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

The algorithm only needs chunk lengths, so it runs on a length histogram whose size is bounded by the sequence
length. This is equivalent to packing the whole corpus at once and yields a short list of packing patterns. Spark
then assigns each chunk to a pattern slot by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from plugcast.operators.ranking import with_rank
from plugcast.runtime import (
    collect_at_most,
    lookup_table,
    create_small_dataframe,
    stored,
)

# Each row describes `copies` adjacent equal-length slots, starting at `first_offset`, in every sequence of a pattern.
SLOTS_SCHEMA = "length long, first_rank long, last_rank long, copies long, first_sequence long, first_offset long"


def pack_chunks(chunks: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Add a zero-based `sequence_id` and an `offset` to chunks with columns `doc_id`, `piece` and `length`.

    Each sequence is filled contiguously from offset 0 and holds at most `max_tokens` tokens. Chunks of equal length
    are assigned to slots in `doc_id`, `piece` order, so the result is independent of partitioning. Raises an error
    if a length is null or outside 1 to `max_tokens`. Duplicate rows, null ids, extra columns and empty inputs
    follow the package conventions.

    Only the keys are sorted. Other columns, such as token ids, are materialized once in compressed form and joined
    to the slot assignments.
    """
    keys = ["length", "doc_id", "piece"]
    row_id = monotonically_increasing_id().alias("number")
    indexed_df = stored(
        chunks.select(*keys, row_id, struct("*").alias("row")), "pieces"
    )
    histogram = dict(
        collect_at_most(
            indexed_df.groupBy("length").count(), max_tokens, "different lengths"
        )
    )
    if not all(
        length is not None and 1 <= length <= max_tokens for length in histogram
    ):
        raise ValueError(f"Every piece must have 1 to {max_tokens} tokens")
    slots_df = create_small_dataframe(
        chunks.sparkSession,
        _generate_slots(best_two_fit(histogram, max_tokens)),
        SLOTS_SCHEMA,
    )
    assignments_df = (
        with_rank(
            indexed_df.select(*keys, "number"),
            ["doc_id", "piece"],
            "rank",
            within=["length"],
        )
        .join(broadcast(slots_df), "length")
        .where("rank BETWEEN first_rank AND last_rank")
        .select(
            "number",
            expr("first_sequence + (rank - first_rank) DIV copies AS sequence_id"),
            expr("first_offset + (rank - first_rank) % copies * length AS offset"),
        )
    )
    input_columns = (
        col("row")[name].alias(name)
        for name in chunks.drop("sequence_id", "offset").columns
    )
    return indexed_df.join(
        lookup_table(assignments_df, otherwise="shuffle_hash"), "number"
    ).select(*input_columns, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `token_ids`, and its chunks' ordered `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack `histogram[length]` chunks of each length, yielding (chunk counts by length, bin count) per pattern.

    Each bin is filled greedily with the longest chunk that fits. Its shortest chunk is then replaced by the
    best-fitting pair of unpacked chunks if that leaves less free space. The pattern is repeated until too few
    chunks of one of its lengths remain, so the number of patterns depends on the capacity, not the corpus size.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    while counts.any():
        remaining = counts.copy()
        greedy_pattern = Counter()
        free_space = capacity
        while (candidate_lengths := np.flatnonzero(remaining[: free_space + 1])).size:
            length = int(candidate_lengths[-1])
            greedy_pattern[length] = min(int(remaining[length]), free_space // length)
            remaining[length] -= greedy_pattern[length]
            free_space -= greedy_pattern[length] * length
        shortest = min(greedy_pattern)
        pair = _find_best_pair(remaining, free_space + shortest)
        pattern = (
            greedy_pattern - Counter([shortest]) + Counter(pair)
            if sum(pair) > shortest
            else greedy_pattern
        )
        required = greedy_pattern | pattern
        num_bins = min(
            (int(counts[length]) - required[length]) // copies + 1
            for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            counts[length] -= copies * num_bins
        yield pattern, num_bins


def _find_best_pair(counts: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available chunk lengths with the largest sum up to `free_space`, or () if no pair fits.

    Ties go to the pair with the largest difference in length.
    """
    lengths = np.flatnonzero(counts[:free_space])
    smaller = lengths[lengths <= free_space // 2]
    larger = lengths[np.searchsorted(lengths, free_space - smaller, side="right") - 1]
    sums = np.where((larger > smaller) | (counts[smaller] > 1), smaller + larger, 0)
    return (
        (int(smaller[sums.argmax()]), int(larger[sums.argmax()])) if sums.any() else ()
    )


def _generate_slots(
    patterns: Iterator[tuple[Counter, int]],
) -> Iterator[tuple[int, ...]]:
    assigned, sequence_id = Counter(), 0
    for pattern, num_bins in patterns:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, assigned[length] + 1, assigned[
                length
            ] + copies * num_bins, copies, sequence_id, offset
            assigned[length] += copies * num_bins
            offset += copies * length
        sequence_id += num_bins

"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value. Equal values therefore map to the same pseudonym across
documents and distinct values never collide, without a lookup table or a shuffle.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from plugcast.llm.batches import iter_text_slices
from plugcast.llm.documents import add_struct_fields
from plugcast.llm.feistel import FeistelCipher
from plugcast.llm.personal_formats import PII_FORMATS, PiiFormat

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
# Every PII value has one of these characters within `_MAX_PREFIX_CHARS` of its start, in or right after its first word.
_TRIGGER_PATTERN = "[0-9@]"
_MAX_PREFIX_CHARS = 64
# A match cannot start inside a word or after a decimal point.
_START_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    restore: bool = False,
) -> DataFrame:
    """Replace valid matches of `formats` in `text` with pseudonyms and add a `spans` column.

    Each span has `kind`, `start` and `end` (code point offsets into the new text, end exclusive). Card numbers and
    IBANs get valid check digits, dates map to valid dates from 1900 to 2099, and separators are preserved. Only
    dates can change length: a single-digit day or month is zero-padded, while a day next to a month name has no
    leading zero. Values that fail validation are unchanged. With `restore`, the same key maps pseudonyms back to
    the original values, so the key is as sensitive as the data.

    Null or empty text is unchanged and has no spans. Duplicate rows, null ids, extra columns and empty inputs follow
    the package conventions. Texts without a digit or @ are not sent to the Python worker.
    """
    pseudonymizer = _Pseudonymizer(FeistelCipher(key, inverse=restore), formats)

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def rewrite(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(
                    map(pseudonymizer.rewrite, text_slice.to_pylist()), _RESULT_TYPE
                )
                for text_slice in iter_text_slices(texts)
            ]
        )

    rewritten = rewrite(when(col("text").rlike(_TRIGGER_PATTERN), col("text")))
    result = struct(
        coalesce(rewritten["text"], "text").alias("text"),
        rewritten["spans"].alias("spans"),
    )
    return add_struct_fields(docs, result)


class _Pseudonymizer:
    def __init__(self, cipher: FeistelCipher, formats: Sequence[PiiFormat]):
        self._cipher = cipher
        self._formats = [
            (pii_format, re.compile(pii_format.pattern, re.ASCII))
            for pii_format in formats
        ]
        self._trigger = re.compile(f"{_TRIGGER_PATTERN}+")
        self._start = re.compile(rf"{_START_BOUNDARY}\S", re.ASCII)

    def rewrite(self, text: str) -> tuple[str | None, list[tuple[str, int, int]]]:
        """Return the pseudonymized text (None if no PII is found) and the spans of its pseudonyms."""
        parts, spans, input_pos, output_pos = [], [], 0, 0
        for kind, start, end, pseudonym in self._values(text):
            output_pos += start - input_pos
            spans.append((kind, output_pos, output_pos + len(pseudonym)))
            parts += [text[input_pos:start], pseudonym]
            input_pos = end
            output_pos = output_pos + len(pseudonym)
        return "".join([*parts, text[input_pos:]]) if spans else None, spans

    def _values(self, text: str) -> Iterator[tuple[str, int, int, str]]:
        """Yield valid PII matches from left to right. Patterns are only tried near a trigger, once per position."""
        position = 0
        while trigger := self._trigger.search(text, position):
            search_start = max(position, trigger.start() - _MAX_PREFIX_CHARS)
            search_start = max(
                search_start, text.rfind(" ", search_start, max(trigger.start() - 1, 0))
            )
            candidate_starts = (
                boundary.start()
                for boundary in self._start.finditer(text, search_start, trigger.end())
            )
            pii_match = next(
                filter(
                    None, (self._value_at(text, start) for start in candidate_starts)
                ),
                None,
            )
            position = pii_match[2] if pii_match else trigger.end()
            if pii_match:
                yield pii_match

    def _value_at(self, text: str, start: int) -> tuple[str, int, int, str] | None:
        for pii_format, pattern in self._formats:
            if (match := pattern.match(text, start)) and (
                pseudonym := pii_format.pseudonym(match[0], self._cipher)
            ):
                return pii_format.kind, start, match.end(), pseudonym
        return None

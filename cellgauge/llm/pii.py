"""Detect and mask personal data (PII) using only built-in Spark expressions, without a shuffle.

A regular expression finds candidate spans, a validator confirms them, and context
keywords around each confirmed span raise or lower its score.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.frames import let, text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.2

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double,byte_start:int,byte_end:int>>"

# Country codes keyed by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR EG UA",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Matches of ``pattern`` that pass ``valid`` get the base ``score``. A nearby ``supporting`` keyword adds
    ``SUPPORT`` and a ``doubting`` keyword subtracts ``DOUBT``. ``trigger`` is a cheap prefilter pattern
    that every match must contain, so texts without it are skipped.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    supporting: str
    doubting: str = "example|sample|dummy"
    trigger: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _passes_luhn(match: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_extract_digits(match), is_valid)


def _passes_mod_97(match: Column) -> Column:
    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
        )
        == 1
    )


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _iban_pattern() -> str:
    patterns = (
        f"(?:{'|'.join(c.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, c in _IBAN_COUNTRIES.items()
    )
    return f"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{'|'.join(patterns)})(?![A-Za-z0-9])"


# The lookbehinds and possessive quantifiers in the first three patterns do not change what matches. They
# keep matching time linear and stack depth constant on runs of a million letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.9,
        "e-?mail|mailto|contact|correo|courriel",
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
        0.7,
        "ip|ipv4|address|host|server|client",
        "version|release|build|section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _passes_luhn,
        0.8,
        "card|visa|mastercard|amex|credit|debit|kreditkarte|carte|tarjeta",
        "order|invoice|tracking|isbn|imei",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        0.7,
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        _passes_mod_97,
        0.8,
        "iban|account|bank|konto|compte|cuenta",
    ),
    # These two have no checksum and resemble ordinary numbers, so they require a supporting keyword.
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.3,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda match: _extract_digits(match).rlike("^[2-9][0-9]{2}[2-9]"),
        0.3,
        "phone|tel|call|mobile|fax",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``pii_spans``: the validated spans scoring at least ``min_score``, ordered by recognizer and then by start.

    Each span has a ``kind``, a ``score``, ``start`` and ``end`` in code points, and ``byte_start`` and
    ``byte_end`` in UTF-8 bytes; end offsets are exclusive. Matches of one kind are leftmost and non-overlapping,
    and a match that fails validation is not retried at a shorter length. Different kinds may overlap.
    The context is up to ``CONTEXT_CHARS`` characters on each side, stopping at the next match of the same pattern.

    A null or empty text has no spans. Rows are processed independently, so duplicate rows give duplicate results.
    """
    return docs.withColumn("pii_spans", _find_all_spans(recognizers, min_score))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace every span reported by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """

    def to_byte_span(span: Column) -> Column:
        return F.struct(
            span["byte_start"].alias("start"),
            span["byte_end"].alias("end"),
            span["kind"].alias("kind"),
        )

    def mask_text(spans: Column) -> Column:
        masked_text = let(
            F.col("text").cast("binary"),
            lambda text_bytes: _mask_spans(text_bytes, spans),
        )
        return F.when(F.size(spans) > 0, masked_text).otherwise(F.col("text"))

    return docs.withColumn(
        "text",
        let(
            F.sort_array(
                F.transform(_find_all_spans(recognizers, min_score), to_byte_span)
            ),
            mask_text,
        ),
    )


def _mask_spans(text_bytes: Column, spans: Column) -> Column:
    # Slicing binary costs only the slice length, whereas slicing a string scans from its start.
    def slice_text(start: Column, end: Column) -> Column:
        return text_bytes.substr(start + 1, end - start).cast("string")

    def replace_spans(max_ends: Column) -> Column:
        def render_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text_bytes))
        return F.concat(F.array_join(F.transform(spans, render_span), ""), tail)

    return let(
        _prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest),
        replace_spans,
    )


def _find_all_spans(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    text, span_arrays = text_or_empty(), []
    for trigger, group in groupby(
        recognizers, key=lambda recognizer: recognizer.trigger
    ):
        span_arrays.append(
            _spans_if(
                text.rlike(trigger),
                F.concat(
                    *(_find_spans(text, recognizer, min_score) for recognizer in group)
                ),
            )
        )
    return F.concat(*span_arrays)


def _spans_if(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS_TYPE))


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Find one recognizer's spans, deriving offsets from the cumulative lengths of the matches and the gaps between them."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def compute_ends(length_fn: Callable[[Column], Column]) -> Column:
            return _prefix_scan(
                F.transform(
                    matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
                ),
                operator.add,
            )

        def build_span(end: Column, i: Column) -> Column:
            score = F.when(
                recognizer.valid(matches[i]),
                _score_context(recognizer, gaps[i], gaps[i + 1]),
            )
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end[0] - F.length(matches[i])).alias("start"),
                end[0].alias("end"),
                score.alias("score"),
                (end[1] - F.octet_length(matches[i])).alias("byte_start"),
                end[1].alias("byte_end"),
            )

        end_offsets = F.zip_with(
            compute_ends(F.length),
            compute_ends(F.octet_length),
            lambda char_end, byte_end: F.array(char_end, byte_end),
        )
        return F.filter(
            F.transform(end_offsets, build_span),
            lambda span: span["score"] >= min_score,
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return _spans_if(F.size(matches) > 0, spans)

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_context(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))
    )

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")

    score = (
        recognizer.score
        + SUPPORT * has_keyword(recognizer.supporting)
        - DOUBT * has_keyword(recognizer.doubting)
    )
    return F.least(F.round(score, 2), F.lit(1.0))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array of counts in log n passes, doubling the stride each pass."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, scan_step
    )

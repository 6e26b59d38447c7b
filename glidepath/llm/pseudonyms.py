"""Format-preserving pseudonymisation of PII in pure Spark SQL, without a shuffle.

A keyed Feistel network permutes the values of each format. The mapping is therefore deterministic
across documents and runs, and distinct values get distinct pseudonyms, with no lookup table to
build, join or secure.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import let
from glidepath.llm.rows import with_struct_fields
from glidepath.llm.value_formats import VALUE_FORMATS, ValueFormat

FEISTEL_ROUNDS = 10


def pseudonymise(
    docs: DataFrame, secret: str, formats: Sequence[ValueFormat] = VALUE_FORMATS
) -> DataFrame:
    """Pseudonymise every valid PII value in ``text`` and list their kinds, in order, in ``replaced``.

    Text length and all other characters are preserved. Values that fail format validation, such as a
    card number with a wrong check digit or the 30th of February, are left unchanged, as are non-ASCII
    letters in an address. Like any permutation, this one may map a value to itself, with probability
    1/N for a format with N possible values.

    Null and empty texts are returned unchanged, with no replacements. Texts are never truncated. Rows
    are processed independently, so null ids, duplicate rows and empty input pass through. Other columns
    are preserved, except that an existing ``replaced`` column is overwritten.

    Anyone who knows ``secret``, or can read the derived key from the query plan, can reverse the pseudonyms.
    """
    return with_struct_fields(docs, pseudonymise_column("text", secret, formats))


def pseudonymise_column(
    column: str, secret: str, formats: Sequence[ValueFormat] = VALUE_FORMATS
) -> Column:
    """Pseudonymise any text column, returning a struct of ``text`` and ``replaced``. See ``pseudonymise``."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pii_pattern = (
        "(?<![0-9A-Za-z])(?:"
        + "|".join(f"{f.before}(?:{f.pattern}){f.after}" for f in formats)
        + ")"
    )

    def replace_matches(matches: Column) -> Column:
        parts = F.zip_with(
            F.split(column, pii_pattern),
            matches["pseudonym"],
            lambda a, b: F.concat_ws("", a, b),
        )
        text = F.when(F.size(matches) > 0, F.array_join(parts, "")).otherwise(
            F.col(column)
        )
        return F.struct(
            text.alias("text"), F.array_compact(matches["kind"]).alias("replaced")
        )

    values = F.regexp_extract_all(F.coalesce(column, F.lit("")), F.lit(pii_pattern), 0)
    return let(
        F.transform(values, lambda value: _pseudonymise_value(value, key, formats)),
        replace_matches,
    )


def feistel_permute(digits: Column, key: Column) -> Column:
    """Apply a keyed permutation to a mixed-radix array of (``digit``, ``radix``) and return the new digits.

    The Feistel halves are the digits at even and odd positions. Rounds alternate between the halves,
    adding a per-digit offset derived from the SHA-256 of the key and the other half.
    """

    def apply_round(state: Column, round_number: Column) -> Column:
        def add_offsets(digest: Column) -> Column:
            def shift_digit(digit: Column, pos: Column) -> Column:
                shifted = F.pmod(
                    digit + F.shiftright(F.xxhash64(digest, pos), 2),
                    digits[pos]["radix"],
                )
                return F.when(
                    pos % 2 == round_number % 2, shifted.cast("int")
                ).otherwise(digit)

            return F.transform(state, shift_digit)

        other_half = F.filter(state, lambda _, pos: pos % 2 != round_number % 2)
        tweak = F.concat(F.array(round_number), digits["radix"], other_half).cast(
            "array<string>"
        )
        return let(F.sha2(F.concat_ws(",", key, tweak), 256), add_offsets)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), digits["digit"], apply_round
    )


def _pseudonymise_value(
    value: Column, key: str, formats: Sequence[ValueFormat]
) -> Column:
    """Return a value's ``kind`` and ``pseudonym``. An invalid value is returned unchanged with a null kind."""

    def build_replacement(format_index: Column) -> Column:
        def by_format(build_expr: Callable[[ValueFormat], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_index == i, build_expr(f))
                    for i, f in enumerate(formats)
                )
            )

        kind = by_format(lambda f: F.lit(f.kind))
        permuted = let(
            by_format(lambda f: f.digits(value)),
            lambda digits: feistel_permute(digits, F.concat(F.lit(key), kind)),
        )
        pseudonym = let(
            permuted, lambda digits: by_format(lambda f: f.write(value, digits))
        )
        return F.struct(
            kind.alias("kind"), F.coalesce(pseudonym, value).alias("pseudonym")
        )

    matches = (
        F.when(value.rlike(f"^(?:{f.pattern})$"), F.when(f.is_valid(value), i))
        for i, f in enumerate(formats)
    )
    return let(F.coalesce(*matches), build_replacement)

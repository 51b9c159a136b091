"""Column rules (Column -> Column) shared by the operators and jobs."""

from ingot.functions.dates import (
    as_date_literal,
    int_date,
    is_bad_int_date,
    is_int_date,
    mdy_text_date,
    null_after,
    timestamp_literal,
)
from ingot.functions.measures import (
    breaks_measure_rule,
    expected_amount,
    int_divide,
    repaired_amount,
    repaired_unit_price,
)
from ingot.functions.text import (
    canonicalize,
    decode,
    decode_synonyms,
    fingerprint,
    has_end_spaces,
    is_decimal_text,
    key_prefix_id,
    key_suffix,
    normalize_passthrough,
    remove_all,
    strip_prefix,
    trimmed,
)

__all__ = [
    "as_date_literal", "breaks_measure_rule", "canonicalize", "decode", "decode_synonyms",
    "expected_amount", "fingerprint", "has_end_spaces", "int_date", "int_divide",
    "is_bad_int_date", "is_decimal_text", "is_int_date", "key_prefix_id", "key_suffix", "mdy_text_date",
    "normalize_passthrough", "null_after",
    "remove_all", "repaired_amount", "repaired_unit_price", "strip_prefix", "timestamp_literal",
    "trimmed",
]

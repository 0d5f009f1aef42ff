"""Column expressions for ids and names, the only join keys between the two feeds."""

import unicodedata
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a null component of a composite key.
MISSING_KEY_PART = "nan"


def extract_id_number(key: Column | str) -> Column:
    """Extract the first digit sequence in a key as a bigint, or null if there is none or it exceeds 18 digits."""
    return F.nullif(F.regexp_extract(key, r"\A\D*(\d{1,18})(?!\d)", 1), F.lit("")).cast(
        "bigint"
    )


def build_prefixed_id(prefix: str, number: Column) -> Column:
    """Build a string key from a prefix and a number."""
    return F.concat(F.lit(prefix), number.cast("string"))


def build_composite_key(*parts: Column | str, separator: str = "") -> Column:
    """Concatenate string columns into a composite key. Without a separator, keys from different parts can collide."""
    return F.concat_ws(
        separator, *(F.coalesce(part, F.lit(MISSING_KEY_PART)) for part in parts)
    )


def display_name(surname: Column | str, forename: Column | str) -> Column:
    """Format a name as 'Surname, Forename' to match the event feed. Returns null if either part is null."""
    return F.concat(surname, F.lit(", "), forename)


def folded_name(name: Column | str) -> Column:
    """Normalize a name: lowercase it, strip accents and punctuation, and sort its words.

    Returns null if the name has no letters. Spark has no built-in Unicode decomposition, so this is the only
    expression that runs in Python, as an Arrow UDF.
    """

    def fold_name(text: str | None) -> str | None:
        decomposed = unicodedata.normalize("NFD", text or "")
        unaccented = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()
        return (
            " ".join(
                sorted(
                    "".join(run)
                    for is_alpha, run in groupby(unaccented, str.isalpha)
                    if is_alpha
                )
            )
            or None
        )

    @F.arrow_udf("string")
    def fold_names(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        return pa.array(
            map(fold_name, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    # Mark the UDF as nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return fold_names.asNondeterministic()(name)

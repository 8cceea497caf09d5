"""Text analysis as Spark column expressions.

Documents and queries go through the same four steps:

1. clean: delete the 32 ASCII punctuation marks and every Unicode decimal digit;
2. lower-case and split at each single whitespace character, the way Spark's
   ``Tokenizer`` does (leading and doubled separators give empty words, trailing
   ones do not; an empty text is one empty word, an all-whitespace text none);
3. drop Spark's default English stop words;
4. replace each word by its Porter2 stem.

Steps 1 to 3 are native expressions and stay inside whole-stage codegen. Step 4 is
an Arrow UDF that stems each distinct word of a batch once.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spindex.sources.scratch import shared_dir
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from spindex.functions.stemmer import stem

# Java regex: the 32 ASCII punctuation marks (POSIX \p{Punct}) and decimal digits
# of every script (general category Nd).
PUNCT_AND_DIGITS = r"[\p{Punct}\p{Nd}]"
PUNCT = r"\p{Punct}"
DIGITS = r"\p{Nd}"

# The six characters Spark's Tokenizer splits at (Java's \s).
WHITESPACE_CHARS = " \t\n\u000b\f\r"
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def strip_punctuation(text: Column) -> Column:
    return F.regexp_replace(text, PUNCT, "")


def strip_digits(text: Column) -> Column:
    return F.regexp_replace(text, DIGITS, "")


def clean(text: Column) -> Column:
    return F.regexp_replace(text, PUNCT_AND_DIGITS, "")


def split_words(text: Column) -> Column:
    """Lower-case and split already-cleaned text like Spark's Tokenizer."""
    lowered = F.lower(text)
    trimmed = F.rtrim(lowered, F.lit(WHITESPACE_CHARS))
    return (
        F.when(text.isNull(), F.array().cast("array<string>"))
        .when((lowered != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1))
    )


def tokenize(text: Column) -> Column:
    """Steps 1 and 2: cleaned, lower-cased words of a raw text; null gives []."""
    return split_words(clean(text))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's
    executors (like ``--py-files``), once per SparkContext."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import os
    import tempfile
    import zipfile

    import spindex

    package_dir = os.path.dirname(os.path.abspath(spindex.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="spindex-pyfiles-"), "spindex.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def stop_words(spark: SparkSession) -> list[str]:
    """Spark's built-in default English stop-word list (181 words).

    Every analysis job starts here, so this is also where the package is shipped
    to the executors for the stemming UDFs."""
    from pyspark.ml.feature import StopWordsRemover

    ship_package(spark)
    shared_dir(spark)
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def drop_stop_words(words: Column, stops: list[str]) -> Column:
    """Step 3 on an array of words, keeping order and repeats."""
    return F.filter(words, lambda w: ~w.isin(stops))


def is_stop_word(word: Column, stops: list[str]) -> Column:
    return word.isin(stops)


# Words of later batches have mostly occurred before.
_cached_stem = lru_cache(maxsize=1 << 17)(stem)


def _stem_values(values: pa.Array) -> pa.Array:
    """Stem a flat string array, calling the stemmer once per distinct value."""
    if len(values) == 0:
        return pa.array([], pa.string())
    encoded = pc.dictionary_encode(values)
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    stems = pa.array([None if w is None else _cached_stem(w) for w in encoded.dictionary.to_pylist()], pa.string())
    return pc.take(stems, encoded.indices)


@arrow_udf(StringType())
def stem_word(words: pa.Array) -> pa.Array:
    """Porter2 stem of every word of a string column."""
    return _stem_values(words)


@arrow_udf(ArrayType(StringType()))
def stem_words(lists: pa.Array) -> pa.Array:
    """Porter2 stem of every element of an array<string> column, order kept."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lists = lists.cast(pa.list_(pa.string()))
    offsets = lists.offsets
    base = offsets[0].as_py() if len(offsets) else 0
    flat = lists.values.slice(base, (offsets[-1].as_py() - base) if len(offsets) else 0)
    stemmed = _stem_values(flat)
    rebased = pc.subtract(offsets, pa.scalar(base, offsets.type))
    return pa.ListArray.from_arrays(rebased, stemmed, mask=lists.is_null())


def analyze(text: Column, stops: list[str]) -> Column:
    """All four steps: the ordered list of index terms of a raw text."""
    return stem_words(drop_stop_words(tokenize(text), stops))


# Java regex for one raw word: a run of characters that are not whitespace in
# Python's sense (str.split), which also counts no-break and other Unicode spaces.
RAW_WORD = (
    r"[^\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def raw_words(text: Column) -> Column:
    """Maximal runs of non-whitespace characters, case and punctuation kept."""
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(text, F.lit(RAW_WORD), 0)
    )


def normal_form(text: Column) -> Column:
    """Trimmed, whitespace runs collapsed to one space, lower-cased; blank gives null."""
    collapsed = F.lower(F.array_join(raw_words(text), " "))
    return F.when(collapsed == F.lit(""), F.lit(None).cast("string")).otherwise(collapsed)

"""Group spelling variants: words that differ by one letter from a far more frequent one.

Comparing every word's one-letter edits over the whole alphabet would make
hundreds of rows a word. So letters are first reduced to a few symbols. Two words
one edit apart have reduced words that are equal or one edit apart as well. The
one-edit neighbourhoods of the reduced words are generated and joined with the
reduced vocabulary, and the words behind each match are compared as written.

The neighbourhood of a long word would be large, so words over ``LONG`` letters
are matched by halves instead: one edit leaves one half as it is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicecast.llm.tables import written

LETTERS = 7  # shorter words have too many neighbours that are words of their own
COUNT = 2
RATIO = 10
LONG = 32
HELD_WORDS = 500_000

_ALPHABET = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))  # by how often text uses them
_SYMBOLS = "abcdef"
_REDUCED = "".join((_SYMBOLS + _SYMBOLS[::-1])[i % (2 * len(_SYMBOLS))] for i in range(len(_ALPHABET)))


def word_counts(docs: DataFrame, letters: int = LETTERS) -> DataFrame:
    """How often each word of at least ``letters`` letters occurs in ``docs`` (text): word and n.

    A word is a longest run of A-Z, a-z and the characters U+00C0 to U+00FF; only A-Z are lower-cased.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        made = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    counts.update(run.findall(text.as_py().encode().lower().decode()))  # bytes fold A-Z alone
                    if len(counts) > HELD_WORDS:
                        yield made()
                        counts.clear()
        yield made()
    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _half_neighbourhood(word: Column) -> Column:
    """A reduced word and those of its neighbours that are shorter, or as long with a later symbol in one place.

    The other half of its neighbourhood has it in theirs, so each two reduced words meet once.
    """
    places = F.sequence(F.lit(1), F.length(word))
    rest = lambda i: F.substring(word, i + 1, F.length(word))
    start = lambda i: F.substring(word, F.lit(1), i - 1)
    deleted = F.transform(places, lambda i: F.concat(start(i), rest(i)))

    def replaced(symbol: str) -> Column:
        earlier = F.filter(places, lambda i: F.substring(word, i, F.lit(1)) < symbol)
        return F.transform(earlier, lambda i: F.concat(start(i), F.lit(symbol), rest(i)))
    return F.array_distinct(F.concat(F.array(word), deleted, *map(replaced, _SYMBOLS[1:])))


def _one_edit_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that one edit tells apart, in time linear in their length, which Spark's edit distance is not."""
    def one_edit(a: str, b: str) -> bool:
        same, end = 0, min(len(a), len(b))
        while same < end:
            middle = (same + end + 1) // 2
            same, end = (middle, end) if a[same:middle] == b[same:middle] else (same, middle - 1)
        return abs(len(a) - len(b)) < 2 and a != b and a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]

    for batch in batches:
        yield batch.filter(pa.array(map(one_edit, batch.column("word").to_pylist(), batch.column("other").to_pylist()), pa.bool_()))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words of ``vocabulary`` (word, n) exactly one inserted, deleted or replaced letter apart, each pair once: word, n, other, other_n."""
    others = vocabulary.toDF("other", "other_n")
    size = F.length("word")
    reduced = lambda word: F.translate(word, _ALPHABET, _REDUCED)
    forms = vocabulary.where(size <= LONG).select(reduced("word").alias("letters")).distinct()
    # Only hashes are shuffled: words that meet by a collision are told apart when compared.
    around = forms.select(F.xxhash64("letters").alias("form"), F.explode(F.transform(_half_neighbourhood(F.col("letters")), lambda x: F.xxhash64(x))).alias("near"))
    meets = around.join(forms.select(F.xxhash64("letters").alias("near")).hint("shuffle_hash"), "near")
    short = (vocabulary.where(size <= LONG).withColumn("form", F.xxhash64(reduced("word"))).join(meets, "form")
             .join(others.where(F.length("other") <= LONG).withColumn("near", F.xxhash64(reduced("other"))), "near")
             .where((F.col("form") != F.col("near")) | (F.col("word") < F.col("other"))))

    def halves(word: str) -> Column:
        """The word's first and last letters, as many as half of it has or half of a word one letter shorter."""
        ends = [F.struct(F.lit(end).alias("end"), half.alias("letters"), F.xxhash64(part(word, half)).alias("hash"))
                for half in (F.floor(F.length(word) / 2).cast("int"), F.floor((F.length(word) - 1) / 2).cast("int")) for end, part in (("first", F.left), ("last", F.right))]
        return F.explode(F.array_distinct(F.array(*ends)))
    long = (vocabulary.where(size >= LONG).withColumn("half", halves("word"))
            .join(others.where(F.length("other") >= LONG).withColumn("half", halves("other")), "half")
            .where((F.col("word") < F.col("other")) & (size + F.length("other") > 2 * LONG)))
    columns = ["word", "n", "other", "other_n"]
    return (short.where(F.levenshtein("word", "other", 1) == 1).select(*columns)
            .union(long.select(*columns).mapInArrow(_one_edit_apart, "word string, n long, other string, other_n long").distinct()))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """The last word that the forms of each word (word, form) lead to.

    Every step leads to a word at least ``RATIO`` times as frequent, which bounds
    their number. Each round doubles the steps taken.
    """
    roots, steps = forms.select("word", F.col("form").alias("root")), 1
    while RATIO**steps * COUNT <= most:
        further = roots.toDF("root", "further")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        steps *= 2
    return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (text) and the more frequent word that each one is a variant of.

    Words have at least ``LETTERS`` letters and occur at least ``COUNT`` times. Two
    are near if one inserted, deleted or replaced letter tells them apart. A
    word's form is its most frequent near word, if that occurs at least ``RATIO``
    times as often; of equally frequent ones it is the first in code-point order.

    Returns word, n, n_near, form, form_n and root, the word at which following
    the forms ends. A word without form is its own root. A null text has no
    words. Other columns are ignored.
    """
    vocabulary = written(word_counts(docs).where(F.col("n") >= COUNT), "spelling")
    pairs = near_words(vocabulary)
    sides = pairs.select(F.explode(F.array(F.struct("word", "n", "other", "other_n"),
                                           F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))).alias("side")).select("side.*")
    best = sides.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    is_form = -F.col("best.rank") >= RATIO * F.col("n")
    near = written(best.select("word", "n_near", F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")), "spelling")
    most = vocabulary.agg(F.max("n")).first()[0] or 0
    roots = _roots(near.where("form is not null"), most)
    return (vocabulary.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root")))

"""Spelling variants: words one edit apart, found by pivotal grams, and the form each of them stands for.

Of each word's bigrams the three rarest are its prefix, and two of them that
do not overlap are its pivots, chosen by dynamic programming to be as rare as
possible. One edit can damage only one of two disjoint bigrams. Of two words
one edit apart, the one whose prefix ends earlier in the order of rarity thus
has a pivot that the other has in its prefix, in the same place counted from the
end that the edit leaves alone. So joining pivots with prefixes on the word's
length and all letters from that end to the bigram finds every such pair.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from marketlens.llm.kept import Kept

RUNS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_TIMES = 5
# A near word this many times as frequent is the form of a word.
DOMINANCE = 5
PREFIX = 3


def lowered(word: Column) -> Column:
    """Lower-case the letters A to Z only."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(word, capitals, capitals.lower())


def damaged(word: Column, number: Column, every: int) -> Column:
    """Drop one code point of the words whose ``number`` is a multiple of ``every``."""
    at = (number % F.length(word)).cast("int")
    shorter = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    return F.when(number % every == 0, shorter).otherwise(word)


def word_counts(words: DataFrame, word: str = "word") -> DataFrame:
    """Words of ``LEAST_LENGTH`` code points or more that occur at least ``LEAST_TIMES`` times, as (``word``, ``n``)."""
    long = words.where(F.length(word) >= LEAST_LENGTH).groupBy(F.col(word).alias("word"))
    return long.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_TIMES)


def prefix_and_pivots(word: str, frequency: dict[str, int]) -> tuple[list[int], list[int]]:
    """Places of a word's rarest bigrams, ties with the last of them included, and of its two pivots."""
    grams = [word[i : i + 2] for i in range(len(word) - 1)]
    rank = [(frequency[g], g) for g in grams]
    last = sorted(rank)[PREFIX - 1]
    prefix = [i for i, r in enumerate(rank) if r <= last]
    places = sorted(sorted(prefix, key=lambda i: (rank[i], i))[:PREFIX])
    # The cheapest pair that ends at each place is the place with the cheapest one that ends before it.
    pairs = []
    for i in places:
        before = [(frequency[grams[j]], j) for j in places if j <= i - 2]
        if before:
            cost, j = min(before)
            pairs.append((cost + frequency[grams[i]], j, i))
    return prefix, list(min(pairs)[1:])


def letter_bits(word: str) -> int:
    """A bit for each letter that occurs an odd number of times; one edit changes two bits at most."""
    bits = 0
    for c in word:
        bits ^= 1 << ord(c) % 63
    return bits


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``other``, ``n``, ``other_n``) exactly one edit apart, in both directions.

    ``words`` has distinct ``word`` values of four or more code points and ``n``.
    """
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    # As many rows as the alphabet has pairs of letters.
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    frequency = dict(map(tuple, counted.collect()))
    places = ArrayType(StructType([StructField("gram", StringType()), StructField("at", IntegerType())]))

    @F.pandas_udf(StructType([StructField("prefix", places), StructField("pivots", places), StructField("letters", LongType())]))
    def chosen(column: pd.Series) -> pd.DataFrame:
        rows = [[[{"gram": w[i : i + 2], "at": i} for i in part] for part in prefix_and_pivots(w, frequency)] for w in column]
        return pd.DataFrame(rows, columns=["prefix", "pivots"]).assign(letters=[letter_bits(w) for w in column])

    placed = Kept(words.select("word", "n", F.length("word").alias("size"), chosen("word").alias("c")), "grams").rows
    # One edit leaves the word as it is on one side of the bigram, so that side is compared whole.
    left, right = F.substring("word", F.lit(1), F.col("g.at") + 2), F.substring("word", F.col("g.at") + 1, F.length("word"))
    sides = F.explode(F.array(F.struct(F.lit("l").alias("side"), left.alias("part")), F.struct(F.lit("r").alias("side"), right.alias("part"))))

    # Side, part and length as one number, which is cheap to move and sort; the words themselves settle each pair.
    def halves(grams: str, sizes: list[Column]) -> DataFrame:
        places = placed.select("word", "n", "size", "c.letters", F.explode(grams).alias("g"))
        keys = F.explode(F.array(*[F.xxhash64("s.side", "s.part", x) for x in sizes])).alias("key")
        return places.select("word", "n", "size", "letters", sides.alias("s")).select("word", "n", "letters", keys)

    size = F.col("size")
    prefixes = halves("c.prefix", [size])
    pivots = halves("c.pivots", [size - 1, size, size + 1]).select(
        "key", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("letters").alias("other_letters")
    )
    # Most pairs already differ in too many letters, which costs far less to see than their distance.
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2
    apart = alike & (F.levenshtein("word", "other", 1) == 1)
    found = prefixes.join(pivots, (prefixes["key"] == pivots["key"]) & apart).select("word", "n", "other", "other_n")
    back = found.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return found.unionByName(back).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` to the last one: (``word``, ``root``). Each round doubles the steps taken."""
    now = Kept(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not now.rows.where("moved").isEmpty():
        ahead = now.rows.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = now.rows.drop("moved").join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        before, now = now, Kept(moved, "roots")
        before.remove()
    return now.rows.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """The form and root of every word of (``word``, ``n``).

    ``form`` is the most frequent near word (ties: the lowest in code-point
    order) if it is ``DOMINANCE`` times as frequent, else null; ``root`` is the
    last word that forms lead to, the word itself without a form. ``n_near``
    counts near words, ``form_n`` is the form's ``n``. An empty table gives no rows.
    """
    words = Kept(words.select("word", "n"), "words").rows
    first = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("first"))
    chosen = -F.col("first.rank") >= DOMINANCE * F.col("n")
    known = Kept(
        words.join(near, "word", "left").select(
            "word", F.when(chosen, F.col("first.other")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(chosen, -F.col("first.rank")).cast("long").alias("form_n"),
        ),
        "forms",
    ).rows
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

"""Collocation mining: find frequent phrases with strongly associated words in each language."""

import math
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, xxhash64

from cabtrace.llm.batches import quoted
from cabtrace.llm.phrase_counts import PhraseCountConfig, count_phrases
from cabtrace.operators.joins import join_lookup
from cabtrace.operators.ordered import top_n_per_group
from cabtrace.sources.scratch import materialize_keys, release

UNKNOWN_LANGUAGE = "und"

# Minimum Dice coefficient, in millionths, over a phrase's split points. Decimals keep the arithmetic exact.
_WEAKEST_SPLIT_SQL = """
    array_min(transform(sequence(1, size(heads) - 1), k -> named_struct(
        'score', (2000000 * CAST(count AS decimal(20))) DIV (CAST(heads[k - 1] AS decimal(20)) + tails[k]),
        'k', k, 'l', heads[k - 1], 'r', tails[k])))"""


def mine_collocations(
    docs: DataFrame,
    top_n: int = 2_000,
    subsumption_percent: int = 80,
    counting: PhraseCountConfig = PhraseCountConfig(),
    text_col: str = "text",
    lang: str | None = "lang",
) -> DataFrame:
    """Return the ``top_n`` phrases per language with their ``rank`` by ``score``, count, then UTF-8 order.

    Only ASCII letters are lowercased. Words are split on spaces and tabs, and phrases do not cross
    ``.,;:!?`` or line breaks. ``a`` is the phrase count, including overlaps, and ``n`` is the language's
    word count. For a split after ``k`` words, ``l`` and ``r`` are the prefix and suffix counts and the
    score is ``2000000 * a // (l + r)``. The lowest-scoring split is used, with ties going to the first.
    A phrase is dropped if a longer frequent phrase contains it and has at least ``subsumption_percent``
    percent of its count.

    The language defaults to ``und`` if it is null or ``lang`` is None. Null and empty texts have no words,
    texts longer than a shard are processed whole, and duplicate rows are each counted. No other columns
    are read, so their names and any ids have no effect. Returns no rows if no phrase is frequent.
    """
    if top_n < 1:
        raise ValueError("top must be positive")
    language = coalesce(
        (quoted(lang) if lang else lit(None)).cast("string"), lit(UNKNOWN_LANGUAGE)
    )
    word_totals, levels = count_phrases(
        docs.select(quoted(text_col), language).toDF("text", "lang"), counting
    )
    pruned_levels = (
        (
            _drop_subsumed_phrases(phrases, longer_phrases, subsumption_percent)
            if longer_phrases
            else phrases
        )
        for phrases, longer_phrases in zip_longest(levels[1:], levels[2:])
    )
    candidates = reduce(lambda acc, df: acc.unionByName(df), pruned_levels)
    scored = candidates.selectExpr(
        "lang", "phrase", "count AS a", f"{_WEAKEST_SPLIT_SQL} AS cut"
    )

    # Take the top N per hash bucket first, so no single task sorts an entire language.
    num_buckets = math.isqrt(sum(level.count() for level in levels[1:]) // top_n) + 1
    order = [desc("cut.score"), desc("a"), "phrase"]
    bucketed = scored.withColumn("part", pmod(xxhash64("phrase"), lit(num_buckets)))
    ranked = top_n_per_group(
        top_n_per_group(bucketed, ["lang", "part"], order, top_n),
        ["lang"],
        order,
        top_n,
    )
    columns = (
        "lang",
        col("rank").cast("long"),
        "phrase",
        "a",
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
        "cut.k",
    )
    result = materialize_keys(
        join_lookup(ranked, word_totals, ["lang"], "inner", ["rank"]).select(*columns),
        "best",
    )
    release(word_totals, *levels)
    return result


def _drop_subsumed_phrases(
    phrases: DataFrame, longer_phrases: DataFrame, percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least ``percent`` percent of their count.

    Checking one-word extensions is sufficient, since extending a phrase never increases its count.
    """
    subphrases = longer_phrases.selectExpr(
        "count", "stack(2, left, element_at(heads, -2), right, tails[1]) AS (id, own)"
    )
    longer_count, subphrase_count = (
        col(name).cast("decimal(20)") for name in ("count", "own")
    )
    return phrases.join(
        subphrases.filter(100 * longer_count >= percent * subphrase_count)
        .select("id")
        .distinct(),
        "id",
        "anti",
    )

"""Quality rules whose cutoffs limit how many good documents they reject.

Every document is measured.  On labelled documents, an exact binomial bound tells for each stratum how strict
the cutoffs may be for the share of good documents beyond them to be surely small.  Of the cutoffs that pass,
those that reject most are taken.  All of it is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frugal.llm.common import stored

#: Each rule rejects documents whose ratio is above a cutoff, to be chosen from these values.
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 1.0)
RULES = {
    "symbols": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "shouting": "n_capitals / word_chars",
}
MEASURES = "__measures"
SPACE = r"[\x20\x09-\x0D]"


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a last column, the struct ``__measures``.

    It has ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_lines``, the lines with a word; ``n_dup_lines``, those equal to an earlier one;
    ``n_repeat_words``, the words in three-word windows found twice or more in the text, the first included;
    and ``n_capitals``, the letters A-Z.  A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    # each step is used more than once by the next, so that Spark computes it once
    cut = docs.select(
        "*", text.alias("__text"), F.array_remove(F.split(text, SPACE + "+"), "").alias("__words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("__lines"))
    windows = cut.select("*", F.expr(
        "transform(slice(__words, 1, greatest(size(__words) - 2, 0)),"
        " (w, i) -> xxhash64(w, __words[i + 1], __words[i + 2]))").alias("__windows"))
    # the places of windows that occur again, in order; each covers up to three words not yet covered
    covered = F.expr("""
        if(size(array_distinct(__windows)) = size(__windows), 0L, aggregate(
            sort_array(flatten(transform(
                array(sort_array(transform(__windows, (h, i) -> struct(h, i)))),
                s -> transform(filter(s, (x, k) -> x.h <=> get(s, k - 1).h or x.h <=> get(s, k + 1).h), x -> x.i)))),
            named_struct('n', 0L, 'last', -3),
            (a, i) -> named_struct('n', a.n + least(3, i - a.last), 'last', i),
            a -> a.n))""")
    # a generated row keeps later filters above it; moved below, they would measure a text anew for each word
    return windows.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.array(F.struct(
        F.size("__words").cast("long").alias("n_words"),
        F.char_length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("__text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        F.char_length(F.regexp_replace("__text", r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
    ))).alias(MEASURES))


def base_failed(m: str = MEASURES) -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return F.expr(f"{m}.n_words < 50 or 100 * {m}.n_repeat_words > 50 * {m}.n_words")


def _beyond(cutoffs: str) -> Column:
    """Whether a measured document is beyond any cutoff in the map column ``cutoffs``."""
    return F.expr(" or ".join("coalesce({0}.{2} > {1}['{4}'] * {0}.{3}, false)".format(
        MEASURES, cutoffs, *ratio.split(" / "), rule) for rule, ratio in RULES.items()))


def choose_cutoffs(labelled: DataFrame, *, max_false_rejection: float = 0.04, error: float = 0.05) -> DataFrame:
    """``(stratum, cutoffs)`` from ``labelled`` (stratum, good, __measures); cutoffs maps a rule to its cutoff.

    With probability ``1 - error``, the rules of every stratum together reject at most the share
    ``max_false_rejection`` of its good documents.  A null stratum is one of its own.

    Each stratum has an equal part of the error and tests cutoffs from loose to strict up to the first that
    fails, so that their number does not divide the error.  Nine tenths of the part are for all rules at one
    cutoff, tested together against the whole share; this takes few documents (116 good ones with five
    strata).  The last tenth is for each rule alone against an equal part of the share, which allows a rule
    stricter cutoffs than the others.  Of the two sets of cutoffs, the one that rejects more bad documents, less
    the good ones, is taken.  A stratum with fewer labelled documents, or whose rules would not reject more bad
    than good ones, has no cutoff.
    """
    ratios = [F.expr(f"coalesce(try_divide({', '.join(f'{MEASURES}.{x}' for x in r.split(' / '))}), 0D)")
              for r in RULES.values()]
    values = F.explode(F.map_from_arrays(
        F.array(*map(F.lit, [*RULES, "all"])), F.array(*ratios, F.greatest(*ratios))))
    rows = labelled.where("good is not null")
    good = rows.groupBy(F.col("stratum").alias("of")).agg(F.count_if("good").alias("n"))
    beyond = (
        rows.select("stratum", "good", values.alias("rule", "value"))
        .select("stratum", "good", "rule", F.explode(F.filter(
            F.array(*map(F.lit, CUTOFFS)), lambda c: c < F.col("value"))).alias("cutoff"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(F.count_if("good").alias("k"), F.count_if(~F.col("good")).alias("bad"))
    )
    # P(at most k of n) if the true share were p, summed from logarithms of the binomial terms
    at_most_k = """aggregate(sequence(1L, greatest(k, 1L)),
        named_struct('term', n * ln(1 - p), 'total', exp(n * ln(1 - p))),
        (a, i) -> if(i > k, a, named_struct(
            'term', a.term + ln((n - i + 1) / i * p / (1 - p)),
            'total', a.total + exp(a.term + ln((n - i + 1) / i * p / (1 - p))))),
        a -> a.total)"""
    # stricter cutoffs have no smaller k, so those that pass are the ones before the first that fails
    tested = (
        beyond.join(good, F.col("stratum").eqNullSafe(F.col("of"))).crossJoin(good.agg(F.count("*").alias("strata")))
        .withColumn("p", F.expr(f"{max_false_rejection}D / if(rule = 'all', 1, {len(RULES)})"))
        .withColumn("alone", F.expr(
            f"if(k < n * p, {at_most_k} <= {error}D / strata * if(rule = 'all', 0.9D, {0.1 / len(RULES)}D), false)"))
        .withColumn("together", F.max(F.expr("alone and rule = 'all'")).over(Window.partitionBy("stratum", "cutoff")))
    )
    sets = (
        tested.where("rule <> 'all' and bad > k")
        .withColumn("set", F.explode(F.expr("array_compact(array(if(together, 1, null), if(alone, 2, null)))")))
        .groupBy("stratum", "set", "rule")
        .agg(F.max_by("cutoff", F.struct(F.col("bad") - F.col("k"), "cutoff")).alias("cutoff"))
        .groupBy(F.col("stratum").alias("of"), "set")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )
    return (
        rows.join(F.broadcast(sets), F.col("stratum").eqNullSafe(F.col("of"))).where(_beyond("cutoffs"))
        .groupBy("stratum", "set").agg(F.sum(F.expr("if(good, -1, 1)")).alias("gain"), F.first("cutoffs").alias("cutoffs"))
        .groupBy("stratum").agg(F.max_by("cutoffs", F.struct("gain", "set")).alias("cutoffs"))
    )


def cutoffs_for(measures: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The cutoffs of :func:`choose_cutoffs`, written down, for measured documents and their quality labels.

    Documents that fail the base rules are left out, as no cutoff decides on them.
    """
    rows = measures.where(~base_failed()).select("doc_id", F.col(stratum).alias("stratum"), MEASURES)
    good = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    return stored(choose_cutoffs(rows.join(good, "doc_id")), "quality_cutoffs")


def judged(measures: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measures`` with ``__kept``: false beyond a base rule or a cutoff of the document's stratum.

    In a stratum without cutoffs, only the base rules count.
    """
    chosen = cutoffs.select(F.col("stratum").alias("__stratum"), F.col("cutoffs").alias("__cutoffs"))
    joined = measures.join(chosen, measures[stratum].eqNullSafe(chosen["__stratum"]), "left")
    return joined.withColumn("__kept", ~(base_failed() | _beyond("__cutoffs"))).drop("__stratum", "__cutoffs")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns.

    They are written down with their measures, as measuring again takes far longer than reading.
    """
    measures = stored(measured(docs), "measured_documents")
    kept = judged(measures, cutoffs_for(measures, labels)).where("__kept")
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])

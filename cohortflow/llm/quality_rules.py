"""Text quality rules whose cutoffs keep false rejections under a proven risk.

A rule rejects documents whose measure exceeds a cutoff. One fold of the
labelled documents proposes, for each measure, the cutoff that rejects bad
documents at a small price in good ones. The other fold tests the rules of a
stratum together, as a document goes if any of them rejects it: first the
cheapest rule, then the two cheapest, and so on. By the exact binomial tail, a
set of rules is used only if one that rejects more than ``risk`` of the good
documents would be this unlikely to look as good, and the error probability is
divided among all sets tested (Bonferroni). All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.storage import in_files, places, saved, without
from cohortflow.operators.ordering import checked_broadcast

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\f\r"
#: Measures and the cutoffs that may be proposed, from lenient to strict.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1),
    "capital_share": (0.9, 0.7, 0.5, 0.3),
    "repeated_word_share": (0.45, 0.4, 0.3, 0.2),
    "repeated_line_share": (0.8, 0.6, 0.4, 0.3),
    "word_length": (20.0, 15.0, 12.0, 10.0, 8.0),
}
#: A proposal may cost one good document for this many bad ones at most.
BAD_FOR_GOOD = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """Words inside a window of three words that occurs twice or more in the array.

    Each window's hash and its position share one long, so a single sort puts
    equal windows side by side; the words themselves are compared to rule out
    equal hashes of different windows.
    """
    def marked(w: Column, low: Column) -> Column:
        last = F.size(w) - 3
        key = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)) \
            .bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))
        place = lambda s, k: F.get(s, k).bitwiseAND(low).cast("int")

        def same(s: Column, j: Column, k: Column) -> Column:
            near = F.get(s, j).bitwiseXOR(F.get(s, k)).between(0, low)
            return F.coalesce(near, F.lit(False)) & F.forall(F.sequence(F.lit(0), F.lit(2)), lambda d: F.get(
                w, place(s, j) + d) == F.get(w, place(s, k) + d))

        return let(F.sort_array(F.transform(F.sequence(F.lit(0), last), key)), lambda s: F.sort_array(F.transform(
            F.filter(F.sequence(F.lit(0), last), lambda k: ((k > 0) & same(s, k, k - 1)) | ((k < last) & same(s, k, k + 1))),
            lambda k: place(s, k))))

    def covered(places: Column) -> Column:
        return F.when(F.size(places) < 2, F.lit(0).cast("long")).otherwise(F.aggregate(
            F.sequence(F.lit(1), F.size(places) - 1), F.lit(3).cast("long"),
            lambda n, k: n + F.least(F.lit(3), F.get(places, k) - F.get(places, k - 1))))

    def count(w: Column) -> Column:
        # The low bits hold the position; as many as the array's length needs.
        low = (F.pow(F.lit(2.0), F.ceil(F.log2(F.size(w) + F.lit(1)))) - 1).cast("long")
        return F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(
            let(low, lambda bits: let(marked(w, bits), covered)))

    return let(words, count)


def measured(documents: DataFrame, text: str = "text", stratum: str = "lang") -> DataFrame:
    """``row`` (the whole input row) with its ``stratum``, counts and measures.

    A null text counts as one without words; a null stratum is one of its own.
    """
    own = documents.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("_text"),
                           F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    bare = F.btrim("_text", F.lit(GAP_CHARS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, GAP))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD))
    counts = own.select(
        "row", "stratum",
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"))).alias("w"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("l"))
    n, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    repeated = F.col("l.all") - F.col("l.distinct")
    return counts.select("*", "w.*").select(
        "row", "stratum", "n_words", "word_chars", "n_symbols", repeated.cast("long").alias("n_dup_lines"),
        "n_repeat_words", ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.struct((F.col("n_symbols") / n).alias("symbols_per_word"), (F.col("n_capitals") / chars).alias("capital_share"),
                 (F.col("n_repeat_words") / n).alias("repeated_word_share"),
                 (repeated / F.greatest(F.col("l.all"), F.lit(1))).alias("repeated_line_share"),
                 (F.col("word_chars") / n).alias("word_length")).alias("measures"))


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series beyond the exact values."""
    x = F.greatest(n.cast("double"), F.lit(20.0))
    series = (x + 0.5) * F.ln(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.ln(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(n: Column, k: Column, risk: float) -> Column:
    """Probability of at most ``k`` of ``n`` events that each have chance ``risk``.

    Sums downwards from ``k`` until further terms no longer change a double;
    1 where ``k`` is not below the expected number.
    """
    n, k = n.cast("long"), k.cast("long")
    top = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                + k * F.ln(F.lit(risk)) + (n - k) * F.ln(F.lit(1 - risk)))
    terms = F.least(k, F.ceil(9 * F.sqrt(n * risk)) + 40)
    ratio = lambda i: i * (1 - risk) / ((n - i + 1) * risk)
    total = F.aggregate(F.sequence(F.lit(0).cast("long"), terms),
                        F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
                        lambda a, j: F.struct((a["sum"] + a["term"]).alias("sum"),
                                              (a["term"] * ratio(k - j)).alias("term")),
                        lambda a: a["sum"])
    return F.when(k >= n * risk, F.lit(1.0)).otherwise(top * total)


def fitted_cutoffs(documents: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """``stratum, cutoffs`` (a map by measure) proven on labelled documents.

    ``documents`` come from :func:`measured`; ``labels`` has ``doc_id`` and
    ``quality`` (1: good), and the lowest label of a repeated id holds.
    Documents that fail the base rule take no part. With chance ``1 - error``
    the cutoffs of no stratum, taken together, reject more than ``risk`` of its
    good documents. Strata with too few labels to prove that get no row.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    proving = (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(2)) == 1).alias("proving")
    narrow = documents.where("not base_failed").select(F.col("row.doc_id").alias("doc_id"), "stratum", "measures")
    labelled = saved(narrow.join(known, "doc_id").select("stratum", "quality", proving, "measures"), "labelled-measures")

    tried = F.array(*[F.struct(F.lit(name).alias("measure"), F.lit(cutoff).alias("cutoff"),
                               (F.col(f"measures.{name}") > cutoff).alias("rejected"))
                      for name, cutoffs in CUTOFFS.items() for cutoff in cutoffs])
    counts = labelled.where("not proving").select("stratum", "quality", F.inline(tried)).where("rejected") \
        .groupBy("stratum", "measure", "cutoff").agg(F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") == 1).alias("good"))
    gain = F.col("bad") - BAD_FOR_GOOD * F.col("good")
    best = F.row_number().over(Window.partitionBy("stratum", "measure").orderBy(gain.desc(), F.desc("cutoff")))
    place = F.row_number().over(Window.partitionBy("stratum").orderBy("good", gain.desc(), "measure"))
    rule = lambda value: F.map_from_entries(F.collect_list(F.struct("measure", value)))
    proposed = saved(counts.where(gain > 0).withColumn("_best", best).where("_best = 1").withColumn("place", place)
                     .groupBy("stratum").agg(rule("cutoff").alias("cutoffs"), rule("place").alias("places")), "proposed-cutoffs")

    # For each good document, the place of the first rule that rejects it: the rules up to there can't be used without it.
    rejected_at = F.array_min(F.array(*[F.when(F.col(f"measures.{name}") > F.col("cutoffs")[name], F.col("places")[name]) for name in CUTOFFS]))
    sizes = range(1, len(CUTOFFS) + 1)
    proof = labelled.where("proving and quality = 1").join(proposed, "stratum").select("stratum", rejected_at.alias("at")) \
        .groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("at") <= k).alias(f"k{k}") for k in sizes])
    tests = proposed.agg(F.sum(F.size("cutoffs"))).first()[0] or 1
    proven = F.greatest(F.lit(0), *[F.when(binomial_tail(F.col("n"), F.col(f"k{k}"), risk) <= error / tests, k) for k in sizes])
    return proposed.join(proof.select("stratum", proven.alias("proven")), "stratum").where("proven > 0").select(
        "stratum", F.map_filter("cutoffs", lambda measure, _: F.col("places")[measure] <= F.col("proven")).alias("cutoffs"))


def judged(documents: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``documents`` of :func:`measured` with ``kept``: no rule rejects the row."""
    proven, _ = checked_broadcast(cutoffs, max_rows=10_000)
    over = F.lit(False)
    for name in CUTOFFS:
        over = over | F.coalesce(F.col(f"measures.{name}") > F.col("cutoffs")[name], F.lit(False))
    return documents.join(proven, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~over)


def measured_narrow(documents: DataFrame, *keys: Column | str) -> DataFrame:
    """The stored result of :func:`measured`, with only ``doc_id`` and the ``keys`` left in ``row``."""
    rows = measured(documents.select("doc_id", "text", "lang", *keys))
    return saved(rows.withColumn("row", F.col("row").dropFields("text", "lang")), "measured-documents")


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Word counts and verdict of every document, in one row each.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``; other columns are left out. A null
    text has no words and so fails the base rule; repeated rows are judged
    each on their own; without labels only the base rule rejects.
    """
    rows = measured_narrow(documents)
    return judged(rows, fitted_cutoffs(rows, labels)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def kept_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with all their columns.

    Every text is measured once. Only its measures and its place in the stored
    files go further, not the text.
    """
    documents = in_files(documents)
    rows = measured_narrow(documents, *places(documents))
    return without(documents, judged(rows, fitted_cutoffs(rows, labels)).where("not kept").select("row.file", "row.at"))

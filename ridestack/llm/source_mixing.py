"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the mixture over its share of the corpus.
Every document draws how often it appears from a Poisson distribution with that mean, by inverting
the distribution at a number hashed from the document and a seed; so no state is shared between
tasks, and a re-run gives the same mixture. The copies are then dealt out in random order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = None  # rows without a source; they are weighted like a source of their own
# Larger rates are drawn as a sum of Poisson numbers of at most this mean, each inverted exactly.
MAX_STEP_RATE = 16.0
FEW_SOURCES = 10_000  # up to this many rates are broadcast


def source_counts(docs: DataFrame, source: str = "source") -> DataFrame:
    """(source, n): the documents of every source."""
    return docs.groupBy(F.col(source).cast("string").alias("source")).agg(F.count("*").alias("n")).checkpoint()


def tempered_weights(counts: DataFrame, power: float = 0.5) -> DataFrame:
    """Add `weight`, in proportion to a power of the counts: 1 keeps the corpus, 0 evens it out."""
    return counts.withColumn("weight", F.pow("n", F.lit(power)))


def repetition_rates(weighted: DataFrame, epochs: float = 1.0) -> DataFrame:
    """(source, rate): mean copies of a document of each source, for a mixture `epochs` times the corpus in size.

    `weighted` has the columns source, n and weight. Sources with a weight but no documents can't be drawn
    from; their share goes to the others.
    """
    present = weighted.where("n > 0")
    # A decimal sum doesn't depend on the order of its rows, so a re-run finds the same rates.
    total, documents = present.agg(F.sum(F.col("weight").cast("decimal(38,18)")).cast("double"), F.sum("n")).first()
    rate = F.col("weight") / F.lit(total) * F.lit(epochs * documents) / F.col("n") if total else F.lit(0.0)
    return present.select("source", rate.alias("rate"))


def _distribution(rate: float) -> list[float]:
    """Cumulative Poisson probabilities, up to where a double can't tell them from one."""
    term = total = math.exp(-rate)
    out = [total]
    while term > 1e-17 or len(out) <= rate:
        term *= rate / len(out)
        total += term
        out.append(total)
    return out


def _uniform(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) hashed from the parts."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11).cast("double") / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, rates: DataFrame | dict[str | None, float], key: str = "doc_id", source: str = "source",
                seed: int = 17, copy: str | None = None) -> DataFrame:
    """The replicated documents in a random order that depends only on the seed.

    Columns stay as they are; `copy`, if named, is added and numbers the copies of a document from
    0. `rates` has one row (source, rate) for each source, or is a dictionary of them; `OTHER` stands for
    rows without a source, and a source without a rate isn't drawn. Rows that repeat a key draw the same
    number. Rows without a key are told apart by their content. An empty table gives an empty table.
    """
    if isinstance(rates, dict):
        rates = docs.sparkSession.createDataFrame(list(rates.items()), "source string, rate double")
    few = rates.limit(FEW_SOURCES + 1).count() <= FEW_SOURCES
    steps = F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_STEP_RATE).cast("int"))
    table = rates.select(F.col("source").alias("_source"), steps.alias("_steps"),
                         F.udf(_distribution, "array<double>", useArrow=False)(F.col("rate") / steps).alias("_distribution"))
    # Maps can't be hashed. For rows with a key the content is null, which leaves a hash as it is.
    hashed = [c for c, kind in docs.dtypes if "map<" not in kind]
    content = F.when(F.col(key).isNull(), F.xxhash64(*hashed))

    def draw(step: Column) -> Column:
        at = _uniform(seed, F.col(key), F.col("_content"), step)
        return F.size(F.filter(F.col("_distribution"), lambda p: p <= at))

    count = F.aggregate(F.sequence(F.lit(1), F.col("_steps")), F.lit(0), lambda total, step: total + draw(step))
    number = copy or "_copy"
    drawn = (
        docs.withColumn("_content", content)
        .join(F.broadcast(table) if few else table, F.col(source).cast("string").eqNullSafe(F.col("_source")))
        .withColumn("_count", count)
        .where("_count > 0")
        .withColumn(number, F.explode(F.sequence(F.lit(0), F.col("_count") - 1)))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), F.col(key), F.col("_content"), F.col(number)))
    )
    kept = [c for c in docs.columns if c != number] + ([number] if copy else [])
    return drawn.repartition("_order").sortWithinPartitions("_order").select(*kept)

"""Estimates over the store: distinct counts, quantiles, frequent names, a flag model.

Sketch-based aggregates (HyperLogLog for distinct counts, Greenwald-Khanna
for quantiles) merge map-side, so their cost per group is fixed however hot
the group. Frequent names are counted exactly with a combining aggregate,
which is cheaper than any sketch at these cardinalities and trivially within
the error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normflat.operators.lookups import decode_lookup
from normflat.plans.reports import company_countries
from normflat.session import materialize


def approx_distinct_models_by_country(model: DataFrame, company: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct model names per company country.

    Each country keeps one HyperLogLog sketch of at most ``2 ** lg_k``
    registers (relative error about ``1.04 / sqrt(2 ** lg_k)``, under 1% at
    the default), built map-side and merged after the shuffle. Small
    countries stay in the sketch's list mode, whose 26-bit coupons almost
    never collide, so their counts are practically exact.
    """
    c = company_countries(company)
    m = model.where(F.col("name").isNotNull()).select("company_id", "name")
    j = m.join(c, m["company_id"] == c["id"], "inner")
    agg = j.groupBy(F.col("country_id").cast("int").alias("country_id")).agg(
        F.hll_sketch_agg("name", lg_k).alias("_sketch"))
    return agg.select("country_id", F.hll_sketch_estimate("_sketch").cast("bigint").alias("distinct_models"))


def approx_income_quantiles(income: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of yearly incomes per year; ``n`` is exact.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    q = F.percentile_approx("income", [0.5, 0.9, 0.99], accuracy)
    agg = income.where(F.col("income").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("year", "n", *[F.col("_q")[i].cast("bigint").alias(a) for i, a in enumerate(["p50", "p90", "p99"])])


def income_outliers_by_year(income: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Incomes below the estimated 1st or above the 99th percentile of their year.

    Both limits are incomes of that year, off by at most ``n / accuracy`` ranks.
    Returns ``company_id, year, income, low, high``; null incomes take no part.
    """
    known = income.where(F.col("income").isNotNull())
    bands = known.groupBy("year").agg(F.percentile_approx("income", [0.01, 0.99], accuracy).alias("_q"))
    bands = bands.select(F.col("year").alias("_year"), F.col("_q")[0].alias("low"), F.col("_q")[1].alias("high"))
    found = known.join(bands, F.col("year").eqNullSafe(F.col("_year"))).where((F.col("income") < F.col("low")) | (F.col("income") > F.col("high")))
    return found.select("company_id", "year", "income", "low", "high")


def approx_top_model_names(model: DataFrame, share: float = 0.01) -> DataFrame:
    """Names holding at least ``share`` of all non-null model rows, with their counts."""
    named = model.where(F.col("name").isNotNull())
    total = named.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share * total))


def founder_links(founder: DataFrame, company: DataFrame) -> DataFrame:
    """Distinct ``(name, company_id)`` pairs of non-empty founder names of stored companies."""
    ids = company.select(F.col("id").alias("company_id")).distinct()
    pairs = founder.where(F.col("full_name").isNotNull() & (F.col("full_name") != "")).select(
        F.col("full_name").alias("name"), "company_id").distinct()
    return pairs.join(ids, "company_id", "left_semi")


def founder_linked_groups(founder: DataFrame, company: DataFrame) -> DataFrame:
    """Connected components of companies that share founder names.

    Min-label propagation over the bipartite company-name graph with pointer
    jumping: each round a name takes the smallest label of its companies,
    each company the smallest label of its names, and then the label of its
    label. The jump halves the remaining distance along a chain, so the
    rounds grow with the logarithm of the longest chain, not its length.
    Every step is an aggregate or an equi-join (names shared by many
    companies combine map-side). Each round is written and read back, so the
    lineage stays one round long and sizes are those of files; a checkpoint
    would keep the estimate of its plan, whose digits multiply with every
    round. Labels only decrease, so the loop ends, when a round changes none.
    """
    pairs = materialize(founder_links(founder, company), "founder-links")
    labels = materialize(pairs.select("company_id").distinct().withColumn("label", F.col("company_id")), "labels")
    while True:
        name_min = pairs.join(labels.hint("merge"), "company_id").groupBy("name").agg(F.min("label").alias("nl"))
        cand = pairs.join(name_min, "name").groupBy("company_id").agg(F.min("nl").alias("cl"))
        step = labels.join(cand, "company_id", "left").select(
            "company_id", F.least("label", F.coalesce("cl", "label")).alias("label"),
            F.col("label").alias("_old"))
        hop = step.select(F.col("company_id").alias("_via"), F.col("label").alias("_hop"))
        new = materialize(step.join(hop.hint("merge"), step["label"] == hop["_via"], "left").select(
            "company_id", F.least("label", F.coalesce("_hop", "label")).alias("label"), "_old"), "labels")
        changed = new.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new.drop("_old")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = labels.join(sizes, "label").where(F.col("group_size") >= 2)
    return out.select("company_id", F.col("label").alias("group_id"), "group_size")


def ev_features(company: DataFrame, link: DataFrame, model: DataFrame, engine: DataFrame) -> DataFrame:
    """Per distinct company: label ``ev`` and the allowed features.

    Features: the set of linked engine labels (as the sorted list of their
    engine ids), the number of models, the foundation year and the country. Identifiers,
    brand and CEO are never used.
    """
    c = company.groupBy("id").agg(F.max(F.col("ev").cast("int")).alias("ev"),
                                  F.min(F.year("foundation")).alias("year"),
                                  F.min("country_id").alias("country_id"))
    typed = decode_lookup(link.select("company_id", "engine_id").distinct(), "engine_id", engine, "id", "type", "type")
    mask = typed.where(F.col("type").isNotNull()).groupBy("company_id").agg(
        F.array_join(F.array_sort(F.collect_set("engine_id")), ",").alias("engines"))
    models = model.groupBy("company_id").agg(F.count(F.lit(1)).alias("n_models"))
    f = c.join(mask, c["id"] == mask["company_id"], "left").drop("company_id")
    f = f.join(models, f["id"] == models["company_id"], "left").drop("company_id")
    n = F.coalesce("n_models", F.lit(0))
    return f.select(
        F.col("id").alias("company_id"), "ev",
        F.coalesce("engines", F.lit("")).alias("engines"),
        F.when(n == 0, 0).when(n < 3, 1).when(n < 10, 2).when(n < 50, 3).otherwise(4).alias("model_band"),
        F.coalesce((F.floor(F.col("year") / 25) * 25).cast("int"), F.lit(-1)).alias("era"),
        F.coalesce("country_id", F.lit(-1)).alias("country_id"),
    )


#: The features of each level of the electric-flag model, by the name of its rate.
EV_LEVELS = {"p1": ["engines"], "p2": ["engines", "model_band", "era"], "p3": ["engines", "model_band", "era", "country_id"]}


def fit_ev_model(features: DataFrame, strength: float = 20.0) -> DataFrame:
    """Smoothed electric rates per feature cell, backed off to coarser cells.

    The model is a hierarchy of exact counts: the global rate, the rate per engine set, per
    (engine set, model band, era) and per those and country, each shrunk toward its parent
    with ``strength`` pseudo-rows. Counts are integers, so the fit does not depend on row
    order or partitioning.
    """
    labelled = features.where(F.col("ev").isNotNull())
    g = labelled.agg(F.sum("ev").alias("e"), F.count(F.lit(1)).alias("n")).first()
    overall = F.lit((float(g["e"] or 0) + 1.0) / (float(g["n"] or 0) + 2.0))
    model, known, parent = None, [], "p0"
    for rate, keys in EV_LEVELS.items():
        counts = labelled.groupBy(*keys).agg(F.sum("ev").alias("_e"), F.count(F.lit(1)).alias("_n"))
        counts = counts.join(model, known) if known else counts.withColumn("p0", overall)
        model = counts.withColumn(rate, (F.col("_e") + F.lit(strength) * F.col(parent)) / (F.col("_n") + F.lit(strength))).drop("_e", "_n")
        known, parent = keys, rate
    return model


def score_ev(features: DataFrame, model: DataFrame) -> DataFrame:
    """``(company_id, p_ev)`` from the most specific cell of the model that exists."""
    first = model.select("p0").first()
    scored = features
    for rate, keys in EV_LEVELS.items():
        scored = scored.join(model.select(*keys, rate).distinct(), keys, "left")
    rates = [F.col(rate) for rate in reversed(EV_LEVELS)]
    return scored.select("company_id", F.coalesce(*rates, F.lit(float(first["p0"]) if first else 0.5)).alias("p_ev"))


def ev_flag_classifier(company: DataFrame, link: DataFrame, model: DataFrame, engine: DataFrame) -> DataFrame:
    """Fit the electric-maker model on the stored companies and score every one of them."""
    f = ev_features(company, link, model, engine).checkpoint()
    return score_ev(f, fit_ev_model(f).checkpoint())

"""Reports over the normalized store: incomes, countries, engines, models, founders.

Every report reads only the columns it needs, pre-aggregates before joining
(a child table is reduced to one row per company or per (company, year)
before it meets the companies), counts repeated company rows once by
reducing ``company`` to its distinct ``(id, country_id)`` pairs, and uses the
skew-safe rank of ``operators.rank`` instead of a window over a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normflat.operators.lookups import decode_lookup
from normflat.operators.rank import rank_desc


def company_countries(company: DataFrame) -> DataFrame:
    """Distinct ``(id, country_id)`` of the stored companies (copies collapse)."""
    return company.select("id", "country_id").distinct()


def income_per_company_year(income: DataFrame) -> DataFrame:
    """``(company_id, year, income)`` summed over non-null incomes; all-null pairs drop out."""
    return (
        income.where(F.col("income").isNotNull())
        .groupBy("company_id", "year").agg(F.sum("income").cast("bigint").alias("income"))
    )


def hq_abroad(company: DataFrame, headquarter: DataFrame, country: DataFrame) -> DataFrame:
    """Company/headquarters pairs whose two non-null country ids differ."""
    c = company_countries(company).where(F.col("country_id").isNotNull())
    h = headquarter.where(F.col("country_id").isNotNull()).select(
        F.col("id").alias("hq_id"), F.col("company_id"), F.col("country_id").alias("hq_country_id"))
    pairs = c.join(h, (c["id"] == h["company_id"]) & (c["country_id"] != h["hq_country_id"]), "inner")
    pairs = decode_lookup(pairs, "country_id", country, "id", "nicename", "company_country")
    pairs = decode_lookup(pairs, "hq_country_id", country, "id", "nicename", "hq_country")
    return pairs.select("company_id", "hq_id", "company_country", "hq_country")


HQ_ABROAD_SQL = """
SELECT c.id AS company_id, h.id AS hq_id, cc.nicename AS company_country, hc.nicename AS hq_country
FROM (SELECT DISTINCT id, country_id FROM company_store) c
JOIN headquarter_store h ON h.company_id = c.id
LEFT JOIN country_ref cc ON cc.id = c.country_id
LEFT JOIN country_ref hc ON hc.id = h.country_id
WHERE c.country_id IS NOT NULL AND h.country_id IS NOT NULL AND c.country_id <> h.country_id
"""


def income_by_country_year(income: DataFrame, company: DataFrame, country: DataFrame) -> DataFrame:
    """Total income and number of companies per (company country, year)."""
    per = income_per_company_year(income)
    c = company_countries(company)
    j = per.join(c, per["company_id"] == c["id"], "inner")
    agg = j.groupBy("country_id", "year").agg(
        F.sum("income").cast("bigint").alias("total_income"),
        F.count(F.lit(1)).alias("companies"),
    )
    agg = decode_lookup(agg, "country_id", country, "id", "nicename", "country")
    return agg.select(F.col("country_id").cast("int"), "country", "year", "total_income", "companies")


INCOME_BY_COUNTRY_YEAR_SQL = """
WITH c AS (SELECT DISTINCT id, country_id FROM company_store)
SELECT c.country_id, n.nicename AS country, i.year, CAST(SUM(i.income) AS BIGINT) AS total_income,
       COUNT(DISTINCT i.company_id) AS companies
FROM income_store i JOIN c ON c.id = i.company_id LEFT JOIN country_ref n ON n.id = c.country_id
WHERE i.income IS NOT NULL
GROUP BY c.country_id, n.nicename, i.year
"""


def income_yoy_change(income: DataFrame) -> DataFrame:
    """Each company's yearly income next to the previous year's, with the change."""
    cur = income_per_company_year(income)
    prev = cur.select(F.col("company_id").alias("_pc"), (F.col("year") + 1).alias("_py"),
                      F.col("income").alias("prev_income"))
    j = cur.join(prev, (cur["company_id"] == prev["_pc"]) & (cur["year"] == prev["_py"]), "left")
    change = F.col("income") - F.col("prev_income")
    return j.select(
        "company_id", "year", "income", "prev_income",
        change.alias("change"),
        F.when(F.col("prev_income") != 0, change.cast("double") / F.abs(F.col("prev_income")).cast("double"))
        .alias("pct_change"),
    )


INCOME_YOY_CHANGE_SQL = """
WITH s AS (SELECT company_id, year, CAST(SUM(income) AS BIGINT) AS income
           FROM income_store WHERE income IS NOT NULL GROUP BY 1, 2)
SELECT a.company_id, a.year, a.income, b.income AS prev_income, a.income - b.income AS change,
       CASE WHEN b.income <> 0 THEN CAST(a.income - b.income AS DOUBLE) / abs(CAST(b.income AS DOUBLE)) END AS pct_change
FROM s a LEFT JOIN s b ON b.company_id = a.company_id AND b.year = a.year - 1
"""


def top_companies_by_income(income: DataFrame, k: int = 10) -> DataFrame:
    """Companies whose yearly income ranks in the top ``k`` of the year, ties included."""
    per = income_per_company_year(income)
    # With a bound on the rank, each task keeps only its own top rows before the shuffle.
    ranked = per.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.desc("income"))))
    return ranked.where(F.col("rank") <= k).select("year", "company_id", "income", "rank")


TOP_COMPANIES_BY_INCOME_SQL = """
WITH s AS (SELECT company_id, year, CAST(SUM(income) AS BIGINT) AS income
           FROM income_store WHERE income IS NOT NULL GROUP BY 1, 2),
r AS (SELECT year, company_id, income, CAST(rank() OVER (PARTITION BY year ORDER BY income DESC) AS INTEGER) AS rank FROM s)
SELECT * FROM r WHERE rank <= 10
"""


def income_rank_in_country(income: DataFrame, company: DataFrame) -> DataFrame:
    """Companies ranked by total income within their country."""
    tot = (
        income.where(F.col("income").isNotNull())
        .groupBy("company_id").agg(F.sum("income").cast("bigint").alias("total_income"))
    )
    c = company_countries(company)
    j = tot.join(c, tot["company_id"] == c["id"], "inner").select(
        F.col("country_id").cast("int").alias("country_id"), "company_id", "total_income")
    return rank_desc(j, ["country_id"], "total_income", "rank").select(
        "country_id", "company_id", "total_income", "rank")


INCOME_RANK_IN_COUNTRY_SQL = """
WITH t AS (SELECT company_id, CAST(SUM(income) AS BIGINT) AS total_income
           FROM income_store WHERE income IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT id, country_id FROM company_store)
SELECT c.country_id, t.company_id, t.total_income,
       CAST(rank() OVER (PARTITION BY c.country_id ORDER BY t.total_income DESC) AS INTEGER) AS rank
FROM t JOIN c ON c.id = t.company_id
"""


def engine_mix_by_country(link: DataFrame, company: DataFrame, engine: DataFrame) -> DataFrame:
    """Distinct companies per (company country, engine type)."""
    links = link.select("company_id", "engine_id").distinct()
    typed = decode_lookup(links, "engine_id", engine, "id", "type", "type").where(F.col("type").isNotNull())
    c = company_countries(company)
    j = typed.join(c, typed["company_id"] == c["id"], "inner")
    return (
        j.groupBy("country_id", "type").agg(F.count_distinct("company_id").alias("companies"))
        .select(F.col("country_id").cast("int"), "type", "companies")
    )


ENGINE_MIX_BY_COUNTRY_SQL = """
WITH c AS (SELECT DISTINCT id, country_id FROM company_store)
SELECT c.country_id, e.type, COUNT(DISTINCT l.company_id) AS companies
FROM engine_link l JOIN engine_ref e ON e.id = l.engine_id JOIN c ON c.id = l.company_id
GROUP BY 1, 2
"""


def ev_share_by_decade(company: DataFrame) -> DataFrame:
    """Share of electric makers by decade of foundation (distinct company ids)."""
    c = (
        company.where(F.col("foundation").isNotNull())
        .groupBy("id").agg(F.min("foundation").alias("foundation"), F.max(F.col("ev").cast("int")).alias("ev"))
    )
    decade = (F.floor(F.year("foundation") / 10) * 10).cast("int")
    agg = c.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum(F.coalesce(F.col("ev"), F.lit(0))).cast("bigint").alias("ev_companies"),
    )
    return agg.withColumn("ev_share", F.col("ev_companies").cast("double") / F.col("companies").cast("double"))


EV_SHARE_BY_DECADE_SQL = """
WITH c AS (SELECT DISTINCT id, foundation, ev FROM company_store WHERE foundation IS NOT NULL)
SELECT CAST(floor(year(foundation) / 10) * 10 AS INTEGER) AS decade, COUNT(*) AS companies,
       CAST(SUM(CASE WHEN ev THEN 1 ELSE 0 END) AS BIGINT) AS ev_companies,
       CAST(SUM(CASE WHEN ev THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS ev_share
FROM c GROUP BY 1
"""


def models_per_company_histogram(company: DataFrame, model: DataFrame) -> DataFrame:
    """How many companies have each number of stored models (0 included)."""
    ids = company.select("id").distinct()
    per = model.groupBy("company_id").agg(F.count(F.lit(1)).alias("_n"))
    j = ids.join(per, ids["id"] == per["company_id"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return j.groupBy(n.alias("n_models")).agg(F.count(F.lit(1)).alias("companies"))


MODELS_PER_COMPANY_HISTOGRAM_SQL = """
WITH ids AS (SELECT DISTINCT id FROM company_store),
per AS (SELECT company_id, COUNT(*) AS n FROM model_store GROUP BY 1)
SELECT CAST(COALESCE(per.n, 0) AS BIGINT) AS n_models, COUNT(*) AS companies
FROM ids LEFT JOIN per ON per.company_id = ids.id GROUP BY 1
"""


def shared_model_names(model: DataFrame) -> DataFrame:
    """Model names used by two or more companies."""
    per = (
        model.where(F.col("name").isNotNull())
        .groupBy("name", "company_id").agg(F.count(F.lit(1)).alias("_rows"))
    )
    agg = per.groupBy("name").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("_rows").cast("bigint").alias("rows"))
    return agg.where(F.col("companies") >= 2)


SHARED_MODEL_NAMES_SQL = """
SELECT name, COUNT(DISTINCT company_id) AS companies, COUNT(*) AS rows
FROM model_store WHERE name IS NOT NULL GROUP BY name HAVING COUNT(DISTINCT company_id) >= 2
"""


def founders_in_many_companies(founder: DataFrame) -> DataFrame:
    """Non-empty founder names found at two or more companies."""
    per = (
        founder.where(F.col("full_name").isNotNull() & (F.col("full_name") != ""))
        .select("full_name", "company_id").distinct()
    )
    return per.groupBy("full_name").agg(F.count(F.lit(1)).alias("companies")).where(F.col("companies") >= 2)


FOUNDERS_IN_MANY_COMPANIES_SQL = """
SELECT full_name, COUNT(DISTINCT company_id) AS companies
FROM founder_store WHERE full_name IS NOT NULL AND full_name <> ''
GROUP BY full_name HAVING COUNT(DISTINCT company_id) >= 2
"""


def companies_missing_children(company: DataFrame, model: DataFrame, founder: DataFrame,
                               headquarter: DataFrame, link: DataFrame, income: DataFrame) -> DataFrame:
    """Stored companies without models, founders, headquarters, engines or income.

    The child keys of all five tables are unioned with a table tag and reduced
    to one row per company (a bit mask), so the companies are joined once.
    """
    tags = [(model, 1), (founder, 2), (headquarter, 4), (link, 8), (income, 16)]
    keys = None
    for df, bit in tags:
        k = df.select(F.col("company_id"), F.lit(bit).alias("_bit")).distinct()
        keys = k if keys is None else keys.unionByName(k)
    mask = keys.groupBy("company_id").agg(F.sum("_bit").cast("int").alias("_mask"))
    ids = company.select("id").distinct()
    j = ids.join(mask, ids["id"] == mask["company_id"], "left").select(
        F.col("id").alias("company_id"), F.coalesce(F.col("_mask"), F.lit(0)).alias("_mask"))

    def has(bit: int):
        return F.col("_mask").bitwiseAND(F.lit(bit)) != 0

    out = j.select(
        "company_id",
        (~has(1)).alias("no_models"), (~has(2)).alias("no_founders"), (~has(4)).alias("no_headquarters"),
        (~has(8)).alias("no_engines"), (~has(16)).alias("no_income"),
    )
    return out.where(F.col("no_models") | F.col("no_founders") | F.col("no_headquarters")
                     | F.col("no_engines") | F.col("no_income"))


COMPANIES_MISSING_CHILDREN_SQL = """
WITH ids AS (SELECT DISTINCT id FROM company_store),
f AS (
  SELECT id AS company_id,
    NOT EXISTS (SELECT 1 FROM model_store m WHERE m.company_id = ids.id) AS no_models,
    NOT EXISTS (SELECT 1 FROM founder_store m WHERE m.company_id = ids.id) AS no_founders,
    NOT EXISTS (SELECT 1 FROM headquarter_store m WHERE m.company_id = ids.id) AS no_headquarters,
    NOT EXISTS (SELECT 1 FROM engine_link m WHERE m.company_id = ids.id) AS no_engines,
    NOT EXISTS (SELECT 1 FROM income_store m WHERE m.company_id = ids.id) AS no_income
  FROM ids)
SELECT * FROM f WHERE no_models OR no_founders OR no_headquarters OR no_engines OR no_income
"""

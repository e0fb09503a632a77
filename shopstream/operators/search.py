"""Keyword search over sale details: tokens, matching, BM25 ranking, paging, facets.

Many searches (a request log) run as one set-based job: a search is a row
``(qkey, dt, keyword)``; its distinct keyword tokens are exploded and joined to the
distinct tokens of that day's sale rows.  Term statistics (rows per token, rows and
mean length per day) are aggregations, computed once per day and token however many
searches share them.  A single search, whose few tokens are known, scores rows with
per-token column expressions and one global aggregation instead (``bm25_single``).

Scoring is BM25 (Robertson and Zaragoza, 2009) with k1 = 1.2 and b = 0.75 and
idf = ln(1 + (N - n + 0.5) / (n + 0.5)), N and the mean length taken over the
day's rows.  Ranks order rows by score rounded to 6 places, descending, then by
order id and line id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shopstream.functions.dates import check_date
from shopstream.functions.text import tokens
from shopstream.operators.ranking import rank_rows

K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6

ROW_KEY = ("order_id", "order_detail_id")


def sku_tokens(lines: DataFrame) -> DataFrame:
    """``(order_detail_id, tokens)`` of each order line's product name."""
    return lines.select(F.col("id").alias("order_detail_id"), tokens(F.col("sku_name")).alias("tokens"))


def keyword_tokens(keyword: Column) -> Column:
    """Distinct tokens of a keyword; a keyword without tokens matches nothing."""
    return F.array_distinct(tokens(keyword))


def keyword_search(sales: DataFrame, date: str, keyword: str) -> DataFrame:
    """Sale rows of day ``date`` whose product name shares any token with ``keyword``.
    The keyword's tokens are a constant that Catalyst folds before execution."""
    check_date(date)
    kw = keyword_tokens(F.lit(keyword).cast("string"))
    return sales.where((F.col("dt") == date) & F.arrays_overlap(tokens(F.col("sku_name")), kw))


def search_total(matches: DataFrame) -> DataFrame:
    """``(total)``: number of matches, 0 when none."""
    return matches.agg(F.count("*").alias("total"))


def single_search(spark: SparkSession, date: str, keyword: str) -> DataFrame:
    """One search as a one-row frame of the shape ``bm25_scores`` expects."""
    check_date(date)
    return spark.range(1).select(
        F.lit(0).cast("bigint").alias("qkey"), F.lit(date).alias("dt"),
        F.lit(keyword).cast("string").alias("keyword"),
    )


def bm25_scores(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """``(qkey, order_id, order_detail_id, score)`` for every sale row matching search
    ``qkey`` (a row of ``searches``: ``qkey, dt, keyword``)."""
    q_terms = searches.select(
        "qkey", "dt", F.explode(keyword_tokens(F.col("keyword"))).alias("t")
    )
    days = searches.select("dt").distinct()
    coll = sales.join(days, "dt", "left_semi").select(
        "dt", *ROW_KEY, tokens(F.col("sku_name")).alias("toks")
    ).withColumn("dl", F.size("toks"))
    stats = coll.groupBy("dt").agg(F.count("*").alias("n_rows"), F.avg("dl").alias("avgdl"))
    wanted = q_terms.select("dt", "t").distinct()
    # One row per row and distinct wanted token; the term frequency is counted inside
    # the row's own token array, so no aggregation is needed for it.
    row_terms = (
        coll.select("dt", *ROW_KEY, "dl", "toks", F.explode(F.array_distinct("toks")).alias("t"))
        .join(wanted, ["dt", "t"], "left_semi")
        .select("dt", *ROW_KEY, "dl", "t", F.size(F.filter("toks", lambda x: x == F.col("t"))).alias("f"))
    )
    doc_freq = row_terms.groupBy("dt", "t").agg(F.count("*").alias("n_with_t"))
    idf = F.log(1 + (F.col("n_rows") - F.col("n_with_t") + 0.5) / (F.col("n_with_t") + 0.5))
    norm = K1 * (1 - B + B * F.col("dl") / F.col("avgdl"))
    term_score = idf * F.col("f") * (K1 + 1) / (F.col("f") + norm)
    return (
        row_terms.join(q_terms, ["dt", "t"])
        .join(doc_freq, ["dt", "t"])
        .join(stats, "dt")
        .groupBy("qkey", *ROW_KEY)
        .agg(F.sum(term_score).alias("score"))
    )


def keyword_token_list(spark: SparkSession, keyword: str) -> list[str]:
    """Tokens of one keyword parameter, computed by Spark with the same rule as the
    product names (a single tiny value, not data)."""
    return list(spark.range(1).select(keyword_tokens(F.lit(keyword).cast("string"))).first()[0] or [])


def bm25_single(spark: SparkSession, day_rows: DataFrame, keyword: str) -> DataFrame:
    """The day's rows matching one keyword, each with its BM25 ``score``.

    With the keyword's few tokens known, term frequencies are per-row array
    expressions, and the collection statistics (row count, mean length, rows per
    token) are one global aggregation joined back as a single row: no explode and no
    shuffle of the rows themselves."""
    kw = keyword_token_list(spark, keyword)
    toks = tokens(F.col("sku_name"))
    coll = day_rows.withColumn("_toks", toks)
    if not kw:
        return coll.where(F.lit(False)).drop("_toks").withColumn("score", F.lit(0.0))
    stats = coll.agg(
        F.count("*").alias("_n_rows"), F.avg(F.size("_toks")).alias("_avgdl"),
        *[F.count_if(F.array_contains("_toks", t)).alias(f"_n{i}") for i, t in enumerate(kw)],
    )
    matches = coll.where(F.arrays_overlap("_toks", F.array(*[F.lit(t) for t in kw])))
    j = matches.crossJoin(F.broadcast(stats))
    norm = K1 * (1 - B + B * F.size("_toks") / F.col("_avgdl"))
    terms = []
    def occurrences(term: str) -> F.Column:
        return F.size(F.filter("_toks", lambda x: x == F.lit(term)))

    for i, t in enumerate(kw):
        f = occurrences(t)
        n = F.col(f"_n{i}")
        idf = F.log(1 + (F.col("_n_rows") - n + 0.5) / (n + 0.5))
        terms.append(F.when(f > 0, idf * f * (K1 + 1) / (f + norm)).otherwise(F.lit(0.0)))
    score = terms[0]
    for t in terms[1:]:
        score = score + t
    return j.select(*day_rows.columns, score.alias("score"))


def rank_scored(scored: DataFrame, group: tuple[str, ...] = ("qkey",)) -> DataFrame:
    """Add ``rank`` (1, 2, 3 ... without ties) within each search, by rounded score
    descending, then order id and line id."""
    return rank_rows(
        scored.withColumn("_rscore", F.round("score", SCORE_DECIMALS)),
        list(group),
        [F.col("_rscore").desc(), F.col("order_id").asc(), F.col("order_detail_id").asc()],
    ).drop("_rscore")


def search_ranked(spark: SparkSession, sales: DataFrame, date: str, keyword: str) -> DataFrame:
    """``(rank, score, order_id, order_detail_id, sku_name)`` of a day's matches."""
    check_date(date)
    scored = bm25_single(spark, sales.where(F.col("dt") == date).select(*ROW_KEY, "sku_name"), keyword)
    return rank_scored(scored, ()).select(F.col("rank").cast("bigint"), "score", *ROW_KEY, "sku_name")


def check_page(page: int, size: int) -> None:
    if not isinstance(page, int) or not isinstance(size, int) or page < 1 or size < 1:
        raise ValueError(f"page and size must be at least 1, got page={page!r} size={size!r}")


def page_bounds(page: Column, size: Column) -> tuple[Column, Column]:
    """Exclusive lower and inclusive upper rank of a page; pages count from 1."""
    page, size = page.cast("bigint"), size.cast("bigint")
    return (page - 1) * size, page * size


def search_page(spark: SparkSession, sales: DataFrame, date: str, keyword: str,
                page: int, size: int) -> DataFrame:
    """Rows ranked ``(page-1)*size < rank <= page*size`` with their sale-detail columns.

    All matches are ranked by range partitions, so pages of any depth cost the same."""
    check_page(page, size)
    check_date(date)
    scored = bm25_single(spark, sales.where(F.col("dt") == date), keyword)
    lo, hi = (page - 1) * size, page * size
    ranked = rank_scored(scored, ())
    return (
        ranked.where((F.col("rank") > lo) & (F.col("rank") <= hi))
        .select(F.col("rank").cast("bigint"), "order_detail_id", "order_id", "order_status",
                "create_time", "user_id", "sku_id", "user_gender", "user_age", "user_level",
                "sku_price", "sku_name", "dt")
        .orderBy("rank")
    )


def terms_facet(matches: DataFrame, field: str, n: int) -> DataFrame:
    """``(rank, value, count)``: the ``n`` most frequent non-null values of ``field``,
    ties by value ascending in the field's own type.  A distributed top-n: each task
    keeps its best ``n`` before the final merge."""
    if n < 1:
        raise ValueError("n must be at least 1")
    counts = matches.where(F.col(field).isNotNull()).groupBy(field).agg(F.count("*").alias("count"))
    order = [F.col("count").desc(), F.col(field).asc()]
    top = counts.orderBy(*order).limit(n)
    # At most n rows remain, so a window over all of them is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col(field).cast("string").alias("value"), "count",
    )


def gender_split(matches: DataFrame) -> DataFrame:
    """``(name, value)``: the two most frequent gender values among matched sale lines."""
    return terms_facet(matches, "user_gender", 2).select(F.col("value").alias("name"), F.col("count").alias("value"))


AGE_BANDS = ((1, "under 20"), (2, "20 to 29"), (3, "30 and over"))


def age_band_counts(age: Column) -> list[Column]:
    """Three conditional counts, one per band; null ages are in no band."""
    return [
        F.count_if(age < 20).alias("b1"),
        F.count_if((age >= 20) & (age < 30)).alias("b2"),
        F.count_if(age >= 30).alias("b3"),
    ]


def age_bands(matches: DataFrame) -> DataFrame:
    """``(seq, name, value)``: matched sale lines per age band, all three bands, in order."""
    counts = matches.agg(*age_band_counts(F.col("user_age")))
    bands = F.array(*[
        F.struct(F.lit(seq).alias("seq"), F.lit(name).alias("name"), F.col(f"b{seq}").alias("value"))
        for seq, name in AGE_BANDS
    ])
    return counts.select(F.inline(bands)).select(F.col("seq").cast("int"), "name", F.col("value").cast("bigint"))


GENDER_TITLE = "User gender"
AGE_TITLE = "User age"


def sale_report(spark: SparkSession, sales: DataFrame, date: str, keyword: str, page: int, size: int) -> DataFrame:
    """One-row report of a search: ``total`` matches, ``stats`` (the gender chart and the
    age-band chart, each a title with ``(name, value)`` options) and ``detail``, the
    requested page of sale rows in rank order.  Every part is an aggregate of at most
    one row, or ``size`` rows for the page, so combining them is bounded."""
    check_page(page, size)
    matches = keyword_search(sales, date, keyword)
    total = search_total(matches)
    gender = gender_split(matches).agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("value")).alias("_k"), F.col("name"), F.col("value")))).alias("_g")).select(
        F.transform("_g", lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value"))).alias("g"))
    ages = age_bands(matches).agg(F.sort_array(F.collect_list(F.struct("seq", "name", "value"))).alias("_a")).select(
        F.transform("_a", lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value"))).alias("a"))
    rows = search_page(spark, sales, date, keyword, page, size)
    detail = rows.agg(F.sort_array(F.collect_list(F.struct(*rows.columns))).alias("_d")).select(
        F.transform("_d", lambda x: x.dropFields("rank")).alias("detail"))
    return total.crossJoin(gender).crossJoin(ages).crossJoin(detail).select(
        "total",
        F.array(
            F.struct(F.lit(GENDER_TITLE).alias("title"), F.coalesce("g", F.array().cast(
                "array<struct<name:string,value:bigint>>")).alias("options")),
            F.struct(F.lit(AGE_TITLE).alias("title"), F.col("a").alias("options")),
        ).alias("stats"),
        F.coalesce("detail", F.array().cast(ArrayType(rows.drop("rank").schema))).alias("detail"),
    )

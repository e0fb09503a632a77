"""Batch plans for users, sale details, map-side joins and keyword search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.dates import check_date, strict_date
from shopstream.operators import joins, sales, search, users
from shopstream.plans import defaults
from shopstream.plans.orders import ENTRIES_SQL, HEADERS_SQL, LINES_SQL, latest_lines, order_table
from shopstream.sources import tables
from shopstream.storage import ensure_checkpoint_dir, run_folder


def user_dimension_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_dimension(tables.user_info(spark, data_dir))


def user_ages(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    return users.user_ages(tables.user_info(spark, data_dir), as_of)


def user_dimension_merge(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Apply user changes to the snapshot and write the merged dimension as a new table."""
    merged = users.merge_user_changes(tables.user_info(spark, data_dir), tables.db_changes(spark, data_dir))
    path = out_path or run_folder(spark, "user_dimension")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def order_line_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_line_full_join(order_table(spark, data_dir), latest_lines(spark, data_dir))


def order_line_interval_join(spark: SparkSession, data_dir: str,
                             ttl_seconds: int = sales.DEFAULT_TTL_SECONDS) -> DataFrame:
    pairs = sales.order_line_interval_join(order_table(spark, data_dir), latest_lines(spark, data_dir), ttl_seconds)
    return pairs.select("order_id", "order_detail_id", "order_arrival_ts", "line_arrival_ts")


def enrich_users(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = sales.order_line_interval_join(order_table(spark, data_dir), latest_lines(spark, data_dir))
    return sales.enrich_users(pairs, user_dimension_scan(spark, data_dir)).select(
        "order_id", "order_detail_id", "user_id", "user_gender", "user_level", "birthday")


def sale_detail(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """The wide sale-detail rows over the whole change stream: orders and lines, each
    the latest insert per id, joined by arrival interval and enriched with users."""
    pairs = sales.order_line_interval_join(order_table(spark, data_dir), latest_lines(spark, data_dir))
    return sales.sale_detail(sales.enrich_users(pairs, user_dimension_scan(spark, data_dir)), as_of)


def merged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged user dimension with ids as text, as orders name accounts."""
    return user_dimension_merge(spark, data_dir).withColumn("user_id", F.col("id").cast("string"))


def merged_user_sale_detail(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Sale details with the users as they are after all changes, so accounts that were created since
    the snapshot keep their sales."""
    pairs = sales.order_line_interval_join(order_table(spark, data_dir), latest_lines(spark, data_dir))
    return sales.sale_detail(sales.enrich_users(pairs, merged_users(spark, data_dir)), as_of)


def product_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, units and amount per product and day."""
    return sales.product_sales_daily(order_table(spark, data_dir), latest_lines(spark, data_dir))


def _join_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    small = user_dimension_scan(spark, data_dir).select("user_id", "user_level")
    large = order_table(spark, data_dir).select("user_id", F.col("id").alias("order_id"))
    return small, large


def broadcast_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    small, large = _join_sides(spark, data_dir)
    return joins.broadcast_inner_join(small, large, "user_id").select("user_id", "user_level", "order_id")


def broadcast_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    small, large = _join_sides(spark, data_dir)
    return joins.broadcast_left_join(small, large, "user_id").select("user_id", "user_level", "order_id")


def broadcast_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    small, large = _join_sides(spark, data_dir)
    return joins.broadcast_right_join(small, large, "user_id").select("user_id", "user_level", "order_id")


def keyword_search(spark: SparkSession, data_dir: str, date: str = defaults.DAY,
                   keyword: str = defaults.KEYWORD) -> DataFrame:
    return search.keyword_search(sale_detail(spark, data_dir), date, keyword)


def search_total(spark: SparkSession, data_dir: str, date: str = defaults.DAY,
                 keyword: str = defaults.KEYWORD) -> DataFrame:
    return search.search_total(keyword_search(spark, data_dir, date, keyword))


def day_sales(spark: SparkSession, data_dir: str, days: DataFrame | str) -> DataFrame:
    """Sale rows of one day (or of the days in a one-column ``dt`` frame), written once
    to the checkpoint directory: ranking reads them several times (term statistics,
    scores, page rows), and reading one day back is far cheaper than rebuilding the
    sale details for every read."""
    ensure_checkpoint_dir(spark)
    sd = sale_detail(spark, data_dir)
    sd = sd.where(F.col("dt") == days) if isinstance(days, str) else sd.join(days, "dt", "left_semi")
    return sd.checkpoint(eager=True)


def search_ranked(spark: SparkSession, data_dir: str, date: str = defaults.DAY,
                  keyword: str = defaults.KEYWORD) -> DataFrame:
    check_date(date)
    return search.search_ranked(spark, day_sales(spark, data_dir, date), date, keyword)


def search_page(spark: SparkSession, data_dir: str, date: str = defaults.DAY, keyword: str = defaults.KEYWORD,
                page: int = defaults.PAGE, size: int = defaults.PAGE_SIZE) -> DataFrame:
    search.check_page(page, size)
    check_date(date)
    return search.search_page(spark, day_sales(spark, data_dir, date), date, keyword, page, size)


def terms_facet(spark: SparkSession, data_dir: str, date: str = defaults.DAY, keyword: str = defaults.KEYWORD,
                field: str = defaults.FACET_FIELD, n: int = defaults.FACET_SIZE) -> DataFrame:
    return search.terms_facet(keyword_search(spark, data_dir, date, keyword), field, n)


def gender_split(spark: SparkSession, data_dir: str, date: str = defaults.DAY,
                 keyword: str = defaults.KEYWORD) -> DataFrame:
    return search.gender_split(keyword_search(spark, data_dir, date, keyword))


def age_bands(spark: SparkSession, data_dir: str, date: str = defaults.DAY,
              keyword: str = defaults.KEYWORD) -> DataFrame:
    return search.age_bands(keyword_search(spark, data_dir, date, keyword))


def sale_report(spark: SparkSession, data_dir: str, date: str = defaults.DAY, keyword: str = defaults.KEYWORD,
                page: int = defaults.PAGE, size: int = defaults.PAGE_SIZE) -> DataFrame:
    """The search report of one request: total, gender and age charts, one page."""
    search.check_page(page, size)
    check_date(date)
    return search.sale_report(spark, day_sales(spark, data_dir, date), date, keyword, page, size)


def sale_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged sale_detail request: match count, gender and age charts, and
    the ids of the requested page.

    Identical requests are answered once, and rows are matched and ranked once for each
    ``qkey``: a day with a keyword's distinct tokens.  Searches that differ only in page, size
    or spelling share it.  All are handled together in one set-based plan, and the answers
    are joined back to every request that asked."""
    ensure_checkpoint_dir(spark)
    req = tables.dash_requests(spark, data_dir).where(F.col("endpoint") == "sale_detail").select(
        "req_id", strict_date(F.col("date_param")).cast("string").alias("dt"), "keyword",
        F.col("startpage").alias("page"), "size")
    valid = F.col("dt").isNotNull() & (F.col("page") >= 1) & (F.col("size") >= 1)
    searches = req.where(valid).select("dt", "keyword", "page", "size").distinct().withColumn(
        "qkey", F.concat_ws(" ", "dt", F.array_sort(search.keyword_tokens(F.col("keyword")))))
    sd = day_sales(spark, data_dir, searches.select("dt").distinct())
    scored = search.bm25_scores(sd, searches.groupBy("qkey", "dt").agg(F.min("keyword").alias("keyword")))
    matched = scored.join(
        sd.select(*search.ROW_KEY, "user_gender", "user_age"), list(search.ROW_KEY))
    # Totals and age bands: one aggregation per search.
    counts = matched.groupBy("qkey").agg(
        F.count("*").alias("total"), *search.age_band_counts(F.col("user_age")))
    # Gender chart: the two most frequent values; at most a handful of groups per search.
    g = matched.where(F.col("user_gender").isNotNull()).groupBy("qkey", "user_gender").agg(
        F.count("*").alias("value"))
    gw = Window.partitionBy("qkey").orderBy(F.col("value").desc(), F.col("user_gender").asc())
    gender = g.withColumn("_r", F.row_number().over(gw)).where(F.col("_r") <= 2).groupBy("qkey").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("value")).alias("_neg"), F.col("user_gender").alias("name"),
                                             "value"))).alias("_g"))
    gender = gender.select("qkey", F.transform("_g", lambda x: F.struct(x["name"].alias("name"),
                                                                         x["value"].alias("value"))).alias("gender"))
    # Requested page: ranks are numbered without sending a whole search to one task.
    ranked = search.rank_scored(scored)
    ranked = ranked.join(searches.select("qkey", "page", "size").distinct(), "qkey")
    lo, hi = search.page_bounds(F.col("page"), F.col("size"))
    asked = ["qkey", "page", "size"]
    page = ranked.where((F.col("rank") > lo) & (F.col("rank") <= hi)).groupBy(*asked).agg(
        F.sort_array(F.collect_list(F.struct("rank", *search.ROW_KEY))).alias("_p"))
    page = page.select(*asked, F.transform("_p", lambda x: F.struct(
        x["order_id"].alias("order_id"), x["order_detail_id"].alias("order_detail_id"))).alias("detail_ids"))
    answers = searches.join(counts, "qkey", "left").join(gender, "qkey", "left").join(page, asked, "left")
    empty_gender = F.array().cast("array<struct<name:string,value:bigint>>")
    empty_ids = F.array().cast("array<struct<order_id:string,order_detail_id:string>>")
    out = req.join(answers, ["dt", "keyword", "page", "size"], "left")
    is_valid = valid
    return out.select(
        "req_id",
        F.when(is_valid, F.coalesce("total", F.lit(0))).cast("bigint").alias("total"),
        F.when(is_valid, F.coalesce("gender", empty_gender)).otherwise(empty_gender).alias("gender"),
        F.when(is_valid, F.array(*[F.coalesce(F.col(f"b{i}"), F.lit(0)).cast("bigint") for i in (1, 2, 3)]))
        .otherwise(F.array().cast("array<bigint>")).alias("age_bands"),
        F.when(is_valid, F.coalesce("detail_ids", empty_ids)).otherwise(empty_ids).alias("detail_ids"),
    )


# DuckDB statements that state what the sale plans return, over the input tables
# registered as views under their own names, with the default parameters.

def tokens_sql(expr: str) -> str:
    """DuckDB form of the token rule: each Han character alone, runs of other letters
    and digits, after lower-casing."""
    return (f"coalesce(regexp_extract_all(regexp_replace(lower({expr}), '(\\p{{Han}})', ' \\1 ', 'g'), "
            f"'[\\p{{L}}\\p{{N}}]+'), [])")


def strict_date_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND strftime(try_strptime({expr}, '%Y-%m-%d'), '%Y-%m-%d') = {expr} "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


SALE_DETAIL_CTE = HEADERS_SQL + "," + LINES_SQL.replace("\nentries AS (", "\nentries_l AS (").replace(
    "FROM entries\n", "FROM entries_l\n") + """,
users AS (SELECT *, CAST(id AS VARCHAR) AS user_id FROM user_info),
pairs AS (
  SELECT o.id AS order_id, l.id AS order_detail_id, o.arrival_ts AS order_arrival_ts,
         l.arrival_ts AS line_arrival_ts, o.user_id, o.order_status, o.create_time,
         l.sku_id, l.sku_name, l.order_price
  FROM order_table o JOIN latest_lines l ON l.order_id = o.id
  WHERE abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) <= 1800000000
),
sale AS (
  SELECT p.order_detail_id, p.order_id, p.order_status, p.create_time, p.user_id, p.sku_id,
         u.gender AS user_gender,
         CAST(trunc(date_diff('day', """ + strict_date_sql("u.birthday") + """, DATE '2026-05-15') / 365.0) AS INTEGER) AS user_age,
         u.user_level,
         CASE WHEN regexp_full_match(p.order_price, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(p.order_price AS DOUBLE) END AS sku_price,
         p.sku_name,
         CASE WHEN length(p.create_time) >= 10 THEN substr(p.create_time, 1, 10) END AS dt,
         u.birthday
  FROM pairs p JOIN users u ON p.user_id = u.user_id
),
matches AS (
  SELECT * EXCLUDE (birthday) FROM sale
  WHERE dt = '2026-05-07' AND len(list_intersect(""" + tokens_sql("sku_name") + ", " + tokens_sql("'lumo'") + """)) > 0
)"""

USER_AGES_SQL = """
SELECT id, birthday,
  CAST(trunc(date_diff('day', """ + strict_date_sql("birthday") + """, DATE '2026-05-15') / 365.0) AS INTEGER) AS age
FROM user_info"""

USER_DIMENSION_SCAN_SQL = """
SELECT id, CAST(id AS VARCHAR) AS user_id, login_name, nick_name, name, phone_num, email, user_level,
       birthday, gender, create_time
FROM user_info"""

ORDER_LINE_FULL_JOIN_SQL = "WITH " + SALE_DETAIL_CTE + """,
o AS (SELECT id FROM order_table)
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
  CASE WHEN o.id IS NOT NULL AND l.id IS NOT NULL THEN 'both'
       WHEN o.id IS NOT NULL THEN 'order_only' ELSE 'line_only' END AS match
FROM o FULL OUTER JOIN latest_lines l ON o.id = l.order_id"""

ORDER_LINE_INTERVAL_JOIN_SQL = "WITH " + SALE_DETAIL_CTE + """
SELECT order_id, order_detail_id, order_arrival_ts, line_arrival_ts FROM pairs"""

ENRICH_USERS_SQL = "WITH " + SALE_DETAIL_CTE + """
SELECT order_id, order_detail_id, user_id, user_gender, user_level, birthday FROM sale"""

SALE_DETAIL_SQL = "WITH " + SALE_DETAIL_CTE + """
SELECT * EXCLUDE (birthday) FROM sale"""

_JOIN_SIDES = "WITH " + HEADERS_SQL + """,
small AS (SELECT CAST(id AS VARCHAR) AS user_id, user_level FROM user_info),
large AS (SELECT user_id, id AS order_id FROM order_table)"""

BROADCAST_INNER_JOIN_SQL = _JOIN_SIDES + """
SELECT s.user_id, s.user_level, l.order_id FROM small s JOIN large l ON s.user_id = l.user_id"""

BROADCAST_LEFT_JOIN_SQL = _JOIN_SIDES + """
SELECT s.user_id, s.user_level, l.order_id FROM small s LEFT JOIN large l ON s.user_id = l.user_id"""

BROADCAST_RIGHT_JOIN_SQL = _JOIN_SIDES + """
SELECT l.user_id, s.user_level, l.order_id FROM small s RIGHT JOIN large l ON s.user_id = l.user_id"""

KEYWORD_SEARCH_SQL = "WITH " + SALE_DETAIL_CTE + """
SELECT * FROM matches"""

SEARCH_TOTAL_SQL = "WITH " + SALE_DETAIL_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total FROM matches"""

GENDER_SPLIT_SQL = "WITH " + SALE_DETAIL_CTE + """
SELECT user_gender AS name, CAST(count(*) AS BIGINT) AS value FROM matches
WHERE user_gender IS NOT NULL GROUP BY user_gender ORDER BY value DESC, name LIMIT 2"""

TERMS_FACET_SQL = "WITH " + SALE_DETAIL_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_gender) AS INTEGER) AS rank,
       user_gender AS value, CAST(count(*) AS BIGINT) AS count
FROM matches WHERE user_gender IS NOT NULL GROUP BY user_gender
ORDER BY rank LIMIT 5"""

AGE_BANDS_SQL = "WITH " + SALE_DETAIL_CTE + """
SELECT * FROM (VALUES
  (1, 'under 20', (SELECT CAST(count(*) AS BIGINT) FROM matches WHERE user_age < 20)),
  (2, '20 to 29', (SELECT CAST(count(*) AS BIGINT) FROM matches WHERE user_age >= 20 AND user_age < 30)),
  (3, '30 and over', (SELECT CAST(count(*) AS BIGINT) FROM matches WHERE user_age >= 30))
) AS t(seq, name, value)"""

SEARCH_RANKED_SQL = "WITH " + SALE_DETAIL_CTE + """,
coll AS (SELECT order_id, order_detail_id, sku_name, """ + tokens_sql("sku_name") + """ AS toks
         FROM sale WHERE dt = '2026-05-07'),
stats AS (SELECT count(*) AS n_rows, avg(len(toks)) AS avgdl FROM coll),
kw AS (SELECT DISTINCT unnest(""" + tokens_sql("'lumo'") + """) AS t),
tf AS (SELECT order_id, order_detail_id, dl, t, count(*) AS f
       FROM (SELECT order_id, order_detail_id, len(toks) AS dl, unnest(toks) AS t FROM coll) JOIN kw USING (t)
       GROUP BY ALL),
dfreq AS (SELECT t, count(*) AS n_with_t FROM tf GROUP BY t),
scored AS (
  SELECT order_id, order_detail_id,
    sum(ln(1 + (n_rows - n_with_t + 0.5) / (n_with_t + 0.5)) * f * 2.2
        / (f + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
  FROM tf JOIN dfreq USING (t) CROSS JOIN stats GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, order_id, order_detail_id) AS BIGINT) AS rank,
       score, order_id, order_detail_id, sku_name
FROM scored JOIN coll USING (order_id, order_detail_id)"""

SEARCH_PAGE_SQL = SEARCH_RANKED_SQL.replace(
    "SELECT CAST(row_number() OVER", "SELECT * FROM (SELECT CAST(row_number() OVER", 1) + """) r
JOIN (SELECT * EXCLUDE (birthday, sku_name) FROM sale WHERE dt = '2026-05-07') s USING (order_id, order_detail_id)
WHERE rank > 0 AND rank <= 10"""

_USER_COLS = ("login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday", "gender")

USER_DIMENSION_MERGE_SQL = "WITH " + ENTRIES_SQL + """,
imgs AS (
  SELECT change_seq, row_index, kind, rc,
         TRY_CAST(coalesce(list_filter(rc.after, lambda x: x.name = 'id')[-1].value,
                           list_filter(rc.before, lambda x: x.name = 'id')[-1].value) AS BIGINT) AS id
  FROM (
    SELECT change_seq, event_type AS kind, unnest(row_changes) AS rc,
           unnest(generate_series(0, len(row_changes) - 1)) AS row_index
    FROM entries
    WHERE database = 'shop_rt' AND entry_type = 'ROWDATA' AND table_name = 'user_info'
      AND event_type IN ('INSERT', 'UPDATE', 'DELETE') AND len(row_changes) > 0
  )
),
per_id AS (
  SELECT id,
    max(CASE WHEN kind = 'DELETE' THEN change_seq * 1000000 + row_index END) AS last_delete,
    max(CASE WHEN kind = 'INSERT' THEN change_seq * 1000000 + row_index END) AS last_insert
  FROM imgs WHERE id IS NOT NULL GROUP BY id
),
pairs AS (
  SELECT i.id, i.change_seq * 1000000 + i.row_index AS pos, unnest(i.rc.after) AS kv
  FROM imgs i WHERE i.id IS NOT NULL AND i.kind <> 'DELETE'
),
after_delete AS (
  SELECT p.id, p.pos, p.kv.name AS col, p.kv.value AS v
  FROM pairs p JOIN per_id d USING (id)
  WHERE d.last_delete IS NULL OR p.pos > d.last_delete
),
latest AS (
  SELECT id, """ + ",\n         ".join(
    f"bool_or(col = '{c}') AS has_{c}, arg_max(v, pos) FILTER (WHERE col = '{c}') AS v_{c}" for c in _USER_COLS) + """
  FROM after_delete GROUP BY id
),
ids AS (SELECT id FROM user_info UNION SELECT id FROM per_id)
SELECT ids.id, """ + ",\n       ".join(
    f"CASE WHEN coalesce(l.has_{c}, false) THEN l.v_{c} WHEN d.last_delete IS NULL THEN u.{c} END AS {c}"
    for c in _USER_COLS) + """
FROM ids LEFT JOIN user_info u USING (id) LEFT JOIN per_id d USING (id) LEFT JOIN latest l USING (id)
WHERE d.last_delete IS NULL OR (d.last_insert IS NOT NULL AND d.last_insert > d.last_delete)"""


MERGED_USER_SALE_DETAIL_SQL = "WITH " + SALE_DETAIL_CTE.replace("FROM user_info)", "FROM (" + USER_DIMENSION_MERGE_SQL + "))") + """
SELECT * EXCLUDE (birthday) FROM sale"""

PRODUCT_SALES_DAILY_SQL = "WITH " + SALE_DETAIL_CTE + """,
sold AS (
  SELECT o.create_date AS day, l.sku_id,
         CASE WHEN regexp_full_match(l.sku_num, '[0-9]+') THEN TRY_CAST(l.sku_num AS BIGINT) END AS units,
         CASE WHEN regexp_full_match(l.order_price, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(l.order_price AS DECIMAL(18,2)) END AS price
  FROM latest_lines l JOIN order_table o ON o.id = l.order_id
)
SELECT day, sku_id, count(*) AS lines, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(price AS DECIMAL(28,2)) * CAST(units AS DECIMAL(10,0))), 0) AS DECIMAL(38,2)) AS amount
FROM sold WHERE day IS NOT NULL AND sku_id IS NOT NULL GROUP BY day, sku_id"""

SALE_REPORT_REQUESTS_SQL = "WITH " + SALE_DETAIL_CTE + """,
req AS (
  SELECT req_id, """ + strict_date_sql("date_param") + """ AS d, keyword, startpage AS page, size
  FROM dash_requests WHERE endpoint = 'sale_detail'
),
valid AS (
  SELECT req_id, strftime(d, '%Y-%m-%d') AS dt, keyword, page, size FROM req
  WHERE d IS NOT NULL AND page >= 1 AND size >= 1
),
qk AS (SELECT *, row_number() OVER () AS qkey FROM (SELECT DISTINCT dt, keyword, page, size FROM valid)),
kw AS (SELECT DISTINCT qkey, dt, unnest(""" + tokens_sql("keyword") + """) AS t FROM qk),
coll AS (SELECT dt, order_id, order_detail_id, user_gender, user_age, """ + tokens_sql("sku_name") + """ AS toks
         FROM sale WHERE dt IN (SELECT dt FROM qk)),
stats AS (SELECT dt, count(*) AS n_rows, avg(len(toks)) AS avgdl FROM coll GROUP BY dt),
rt AS (SELECT dt, order_id, order_detail_id, dl, t, count(*) AS f
       FROM (SELECT dt, order_id, order_detail_id, len(toks) AS dl, unnest(toks) AS t FROM coll) GROUP BY ALL),
dfreq AS (SELECT dt, t, count(*) AS n_with_t FROM rt GROUP BY dt, t),
scored AS (
  SELECT kw.qkey, rt.order_id, rt.order_detail_id,
    sum(ln(1 + (n_rows - n_with_t + 0.5) / (n_with_t + 0.5)) * f * 2.2
        / (f + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
  FROM kw JOIN rt USING (dt, t) JOIN dfreq USING (dt, t) JOIN stats USING (dt) GROUP BY ALL
),
m AS (SELECT s.*, c.user_gender, c.user_age FROM scored s JOIN coll c USING (order_id, order_detail_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY qkey ORDER BY round(score, 6) DESC, order_id, order_detail_id)
                     AS rank FROM m),
tot AS (SELECT qkey, count(*) AS total, count(*) FILTER (WHERE user_age < 20) AS b1,
               count(*) FILTER (WHERE user_age >= 20 AND user_age < 30) AS b2,
               count(*) FILTER (WHERE user_age >= 30) AS b3 FROM m GROUP BY qkey),
g AS (SELECT * FROM (SELECT qkey, user_gender AS name, count(*) AS value FROM m
                     WHERE user_gender IS NOT NULL GROUP BY qkey, user_gender)
      QUALIFY row_number() OVER (PARTITION BY qkey ORDER BY value DESC, name) <= 2),
gl AS (SELECT qkey, list({'name': name, 'value': CAST(value AS BIGINT)} ORDER BY value DESC, name) AS gender
       FROM g GROUP BY qkey),
pg AS (SELECT r.qkey, list({'order_id': r.order_id, 'order_detail_id': r.order_detail_id} ORDER BY r.rank) AS ids
       FROM ranked r JOIN qk USING (qkey) WHERE r.rank > (qk.page - 1) * qk.size AND r.rank <= qk.page * qk.size
       GROUP BY r.qkey)
SELECT r.req_id,
  CASE WHEN v.req_id IS NOT NULL THEN CAST(coalesce(tot.total, 0) AS BIGINT) END AS total,
  CASE WHEN v.req_id IS NOT NULL AND gl.gender IS NOT NULL THEN gl.gender
       ELSE CAST([] AS STRUCT(name VARCHAR, value BIGINT)[]) END AS gender,
  CASE WHEN v.req_id IS NOT NULL THEN [CAST(coalesce(tot.b1, 0) AS BIGINT), CAST(coalesce(tot.b2, 0) AS BIGINT),
                                       CAST(coalesce(tot.b3, 0) AS BIGINT)]
       ELSE CAST([] AS BIGINT[]) END AS age_bands,
  CASE WHEN v.req_id IS NOT NULL AND pg.ids IS NOT NULL THEN pg.ids
       ELSE CAST([] AS STRUCT(order_id VARCHAR, order_detail_id VARCHAR)[]) END AS detail_ids
FROM req r
LEFT JOIN valid v USING (req_id)
LEFT JOIN qk ON qk.dt = v.dt AND qk.keyword IS NOT DISTINCT FROM v.keyword AND qk.page = v.page AND qk.size = v.size
LEFT JOIN tot ON tot.qkey = qk.qkey
LEFT JOIN gl ON gl.qkey = qk.qkey
LEFT JOIN pg ON pg.qkey = qk.qkey"""

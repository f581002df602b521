"""Queries over news: cleaning, fetch outcomes, calendar, collection and volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import calendar as cal
from panelcast.operators import ingest
from panelcast.operators import mentions, reach, reaction
from panelcast.operators import news as nw
from panelcast.plans.common import CLEAN_BARS_CTES, CLEAN_NEWS_CTES, UNIVERSE_CTES, WS, bars, news, table, with_ctes
from panelcast.session import scratch_path

AS_OF = dt.date(2023, 12, 29)


def ingest_news(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each news item with a usable headline."""
    return news(spark, folder)


INGEST_NEWS_SQL = with_ctes(*CLEAN_NEWS_CTES, "SELECT * FROM clean_news")


def news_quarantine(spark, folder):
    """News ids whose current headline is missing or blank."""
    return ingest.news_quarantine(table(spark, folder, "news_items"))


NEWS_QUARANTINE_SQL = with_ctes(CLEAN_NEWS_CTES[0], f"""
SELECT news_id, symbol, fetched_at,
       CASE WHEN headline IS NULL THEN 'missing_headline' ELSE 'blank_headline' END AS reason
FROM news_current WHERE headline IS NULL OR trim(headline, {WS}) = ''""")


def news_fetch_outcomes(spark, folder):
    """Final outcome of the news requests per symbol and requested day."""
    return ingest.news_fetch_outcomes(table(spark, folder, "news_fetch_log"))


NEWS_FETCH_OUTCOMES_SQL = f"""
WITH l AS (SELECT *, upper(trim(symbol, {WS})) AS sym FROM news_fetch_log)
SELECT sym AS symbol, request_date, count(*) AS attempts,
       arg_max(status, (requested_at, log_id)) AS final_status,
       bool_or(status = 200) AS succeeded,
       arg_max(item_count, (requested_at, log_id)) FILTER (WHERE status = 200) AS items
FROM l GROUP BY sym, request_date"""


def trading_calendar(spark, folder):
    """2023 calendar days with weekday, public-holiday and trading-day flags."""
    return cal.trading_calendar(table(spark, folder, "holidays"), dt.date(2023, 1, 1),
                                dt.date(2023, 12, 31))


TRADING_CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS calendar_date, CAST(isodow(d) AS INTEGER) AS weekday,
       CAST(d AS DATE) IN (SELECT holiday_date FROM holidays) AS is_holiday,
       isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
         AS is_trading_day
FROM generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY) t(d)"""


def headline_matches(spark, folder):
    """Clean news items whose headline mentions one of the symbol's keywords."""
    return nw.headline_matches(news(spark, folder), table(spark, folder, "universe"))


MATCH_CTES = [
    f"""kw AS (SELECT DISTINCT ON (symbol) upper(trim(symbol, {WS})) AS symbol, news_keywords
       FROM universe)""",
    """matches AS (
  SELECT n.news_id, n.symbol, n.news_date, n.published_at, n.headline,
         list_filter(k.news_keywords, lambda x: x IS NOT NULL AND length(x) > 0
                     AND contains(lower(n.headline), lower(x)))[1] AS matched_keyword
  FROM clean_news n JOIN kw k USING (symbol))""",
]

HEADLINE_MATCHES_SQL = with_ctes(*CLEAN_NEWS_CTES, *MATCH_CTES,
                                 "SELECT * FROM matches WHERE matched_keyword IS NOT NULL")


def capped_headlines(spark, folder, as_of: dt.date = AS_OF, days: int = 7, limit: int = 35,
                     watch_list: str = "sentiment"):
    """Each member's matching headlines over its latest trading days, at most ``limit``."""
    universe, holidays = table(spark, folder, "universe"), table(spark, folder, "holidays")
    window = cal.latest_trading_days(holidays, as_of, days)
    recent = news(spark, folder, min(window), max(window))
    return nw.capped_headlines(recent, universe, holidays, as_of, days, limit, watch_list)


def capped_ctes(as_of: str) -> list[str]:
    return [
        *CLEAN_NEWS_CTES, *UNIVERSE_CTES, *MATCH_CTES,
        f"""win AS (
  SELECT d, row_number() OVER (ORDER BY d DESC) AS day_no FROM (
    SELECT CAST(t.d AS DATE) AS d
    FROM generate_series(DATE '{as_of}' - INTERVAL 90 DAY, DATE '{as_of}', INTERVAL 1 DAY) t(d)
    WHERE isodow(t.d) <= 5 AND CAST(t.d AS DATE) NOT IN (SELECT holiday_date FROM holidays))
  ORDER BY d DESC LIMIT 7)""",
        """capped AS (
  SELECT symbol, CAST(seq AS INTEGER) AS seq, news_id, news_date, headline FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol
                                 ORDER BY news_date DESC, published_at DESC, news_id DESC) AS seq
    FROM matches
    WHERE matched_keyword IS NOT NULL AND news_date IN (SELECT d FROM win)
      AND symbol IN (SELECT symbol FROM members WHERE watch_list = 'sentiment'))
  WHERE seq <= 35)""",
    ]


CAPPED_HEADLINES_SQL = with_ctes(*capped_ctes("2023-12-29"), "SELECT * FROM capped")


def collection_summary(spark, folder, as_of: dt.date = AS_OF, days: int = 7, limit: int = 35,
                       watch_list: str = "sentiment"):
    """Headlines per member and window day, with the running total."""
    capped = capped_headlines(spark, folder, as_of, days, limit, watch_list)
    return nw.collection_summary(capped, table(spark, folder, "universe"),
                                 table(spark, folder, "holidays"), as_of, days, watch_list)


COLLECTION_SUMMARY_SQL = with_ctes(*capped_ctes("2023-12-29"), """
grid AS (SELECT DISTINCT m.symbol, w.d AS news_date, CAST(w.day_no AS INTEGER) AS day_no
         FROM members m, win w WHERE m.watch_list = 'sentiment')""", """
c AS (SELECT g.symbol, g.news_date, g.day_no,
             (SELECT count(*) FROM capped x WHERE x.symbol = g.symbol
                                             AND x.news_date = g.news_date) AS headlines
      FROM grid g)""", """
SELECT symbol, news_date, day_no, headlines,
       CAST(sum(headlines) OVER (PARTITION BY symbol ORDER BY day_no) AS BIGINT) AS cumulative
FROM c""")


def news_daily_counts(spark, folder):
    """Items, distinct headlines and sources per symbol and publication day."""
    return nw.news_daily_counts(news(spark, folder))


NEWS_DAILY_COUNTS_SQL = with_ctes(*CLEAN_NEWS_CTES, """
SELECT symbol, news_date, count(*) AS items, count(DISTINCT headline) AS distinct_headlines,
       count(DISTINCT source) AS sources
FROM clean_news GROUP BY symbol, news_date""")


def distinct_headlines(spark, folder, as_of: dt.date = AS_OF, days: int = 7, limit: int = 35):
    """Distinct collected headline texts per symbol with first position and copies."""
    return nw.distinct_headlines(capped_headlines(spark, folder, as_of, days, limit))


DISTINCT_HEADLINES_SQL = with_ctes(*capped_ctes("2023-12-29"), """
SELECT symbol, headline, CAST(min(seq) AS INTEGER) AS first_seq, count(*) AS copies
FROM capped GROUP BY symbol, headline""")


def headline_mentions(spark, folder):
    """Every company named by a clean news item's headline, whatever symbol it was fetched for."""
    return mentions.headline_mentions(news(spark, folder), table(spark, folder, "universe"))


HEADLINE_MENTIONS_SQL = with_ctes(CLEAN_NEWS_CTES[0], CLEAN_NEWS_CTES[1], f"""
named AS (SELECT DISTINCT upper(trim(symbol, {WS})) AS symbol, lower(k) AS keyword
          FROM (SELECT symbol, unnest(news_keywords) AS k FROM universe) WHERE length(k) > 0)""", """
SELECT n.news_id, k.symbol, n.symbol AS requested_symbol, n.news_date,
       list(k.keyword ORDER BY k.keyword) AS keywords
FROM clean_news n JOIN named k ON contains(lower(n.headline), k.keyword)
GROUP BY n.news_id, k.symbol, n.symbol, n.news_date""")


def news_reaction(spark, folder):
    """Move of each stock and of the index from the close before a news item to the one after."""
    return reaction.news_reaction(news(spark, folder), bars(spark, folder), table(spark, folder, "universe"))


NEWS_REACTION_SQL = with_ctes(*CLEAN_NEWS_CTES, *CLEAN_BARS_CTES, *UNIVERSE_CTES, """
closes AS (SELECT symbol, timestamp, close, timestamp + INTERVAL 16 HOUR AS closed_at FROM clean_bars)""", """
index_bars AS (SELECT timestamp, min(close) AS close FROM clean_bars JOIN index_symbol USING (symbol)
               GROUP BY timestamp)""", """
sides AS (
  SELECT n.news_id, n.symbol, n.published_at, b.timestamp AS before_bar, b.close AS before_close,
         (SELECT min(timestamp) FROM closes c WHERE c.symbol = n.symbol AND c.closed_at > n.published_at) AS after_bar
  FROM clean_news n ASOF LEFT JOIN closes b ON b.symbol = n.symbol AND b.closed_at <= n.published_at)""", """
SELECT s.news_id, s.symbol, s.published_at, s.before_bar, s.after_bar, s.before_close,
       a.close AS after_close, a.close / s.before_close - 1 AS reaction, j.close / i.close - 1 AS index_reaction
FROM sides s LEFT JOIN closes a ON a.symbol = s.symbol AND a.timestamp = s.after_bar
LEFT JOIN index_bars i ON i.timestamp = s.before_bar LEFT JOIN index_bars j ON j.timestamp = s.after_bar""")


def headline_reach(spark, folder, start: dt.date = dt.date(2023, 1, 1), end: dt.date = AS_OF):
    """Items and estimated distinct headlines per symbol between two days, from daily summaries.

    The summaries are stored first, so other ranges need no news: ask
    ``reach.headline_reach(reach.read_summaries(spark, path), first, last)``.
    """
    path = scratch_path(spark, "headline-reach")
    reach.refresh_summaries(spark, news(spark, folder), path)
    return reach.headline_reach(reach.read_summaries(spark, path), start, end)

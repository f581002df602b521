"""Declared schemas and readers for the landed tables, plus table sinks."""

from panelcast.sources.schemas import (DAILY_BARS, HEADLINE_LABELS, HOLIDAYS, NEWS_FETCH_LOG,
                                       NEWS_ITEMS, SCHEMAS, UNIVERSE)
from panelcast.sources.news_json import read_news_responses, stream_news_responses
from panelcast.sources.tables import read_stream, read_table, write_features, write_partitioned

__all__ = ["DAILY_BARS", "HEADLINE_LABELS", "HOLIDAYS", "NEWS_FETCH_LOG", "NEWS_ITEMS",
           "SCHEMAS", "UNIVERSE", "read_news_responses", "read_stream", "read_table",
           "stream_news_responses", "write_features", "write_partitioned"]

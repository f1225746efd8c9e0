"""Registry of the analyses, streaming jobs and plans exposed by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from changeflow.graph import editors
from changeflow.models import anomalies, forecast, likelihood, segments
from changeflow.operators import (
    breakdowns,
    inspection,
    pages,
    rankings,
    rolling,
    sketches,
    time_series,
    users,
)
from changeflow.plans import behavior, history, ingest, live, reports
from changeflow.schemas import DELIVERY_SCHEMA, EVENT_SCHEMA, FEED_LINE_SCHEMA
from changeflow.streaming import activity, counters, event_time, followups, windows
from changeflow.streaming.ingest import monitor_feed

_OPERATOR_MODULES = (
    breakdowns,
    rankings,
    time_series,
    inspection,
    pages,
    users,
    rolling,
    sketches,
)
_MODEL_MODULES = (editors, likelihood, segments, forecast, anomalies)


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _requires_only_events(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["events"]


def get_doc_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


# Functions whose only required argument is the events DataFrame.
ANALYSES = {
    name: function
    for name, function in _get_public_functions(
        *_OPERATOR_MODULES, *_MODEL_MODULES
    ).items()
    if _requires_only_events(function)
}

# Functions that take a SparkSession and a directory of exported tables.
PLANS = _get_public_functions(ingest, history, live, reports, behavior)

# Maps each output table to (streaming job, input schema). Each job takes a store and a stream.
STREAMS = {
    "feed_stats": (monitor_feed, FEED_LINE_SCHEMA),
    "minute_counters": (counters.keep_minute_counters, DELIVERY_SCHEMA),
    "day_counters": (counters.keep_day_counters, DELIVERY_SCHEMA),
    "total_counters": (counters.keep_total_counters, DELIVERY_SCHEMA),
    "minute_boards": (counters.keep_minute_boards, DELIVERY_SCHEMA),
    "day_boards": (counters.keep_day_boards, DELIVERY_SCHEMA),
    "total_board": (counters.keep_total_board, DELIVERY_SCHEMA),
    "sliding_counters": (windows.publish_sliding_counters, DELIVERY_SCHEMA),
    "sliding_top_users": (windows.publish_top_users, DELIVERY_SCHEMA),
    "wiki_spike_scores": (windows.publish_wiki_spike_scores, DELIVERY_SCHEMA),
    "burst_alerts": (windows.publish_burst_alerts, DELIVERY_SCHEMA),
    "minute_activity": (activity.keep_minute_activity, DELIVERY_SCHEMA),
    "page_state": (event_time.keep_page_state, EVENT_SCHEMA),
    "user_sessions": (event_time.keep_user_sessions, EVENT_SCHEMA),
    "filter_followups": (followups.keep_filter_followups, EVENT_SCHEMA),
}

"""DataFrame operators: parsing, identity filters, interactions, reports, CSV."""

from logflow.operators.attribution import banner_recommendations, click_impressions
from logflow.operators.audience import (
    address_request_peaks,
    banner_day_sketches,
    response_size_percentiles,
    subscriber_reach,
    subscriber_retention,
    weekly_reach,
)
from logflow.operators.banners import banner_click_report, banner_click_through, subscriber_sessions, url_parameter
from logflow.operators.csv_encoding import encode_fields, render_csv_rows
from logflow.operators.identity import (
    CLICK_MARKER,
    click_requests,
    identified_loose,
    identified_strict,
    identity_disagreement,
    is_click,
    loose_identity,
    strict_identity,
)
from logflow.operators.interactions import (
    DEFAULT_TAG,
    INTERACTION_COLUMNS,
    click_interactions,
    interaction_fields,
    interaction_values,
    project_interactions,
    tagged_interactions,
    union_clicks_visits,
)
from logflow.operators.parsing import (
    ACCESS_LINE_GROUPS,
    ACCESS_LINE_PATTERN,
    COMBINED_WITH_SUBSCRIBER,
    PARSED_COLUMNS,
    REQUEST_PATTERN,
    LineLayout,
    fits_layout,
    parse_access_lines,
    unparsed_lines,
)
from logflow.operators.reports import (
    STATUS_COLUMNS,
    count_by_verb_status,
    order_by_verb,
    preview_rows,
    verb_status_report,
)
from logflow.operators.visits import frequent_request_paths, subscriber_identities

__all__ = [
    "address_request_peaks",
    "banner_day_sketches",
    "banner_recommendations",
    "click_impressions",
    "frequent_request_paths",
    "response_size_percentiles",
    "subscriber_identities",
    "subscriber_reach",
    "subscriber_retention",
    "weekly_reach",
    "banner_click_report",
    "banner_click_through",
    "subscriber_sessions",
    "url_parameter",
    "ACCESS_LINE_GROUPS",
    "ACCESS_LINE_PATTERN",
    "CLICK_MARKER",
    "COMBINED_WITH_SUBSCRIBER",
    "DEFAULT_TAG",
    "INTERACTION_COLUMNS",
    "PARSED_COLUMNS",
    "REQUEST_PATTERN",
    "STATUS_COLUMNS",
    "LineLayout",
    "click_interactions",
    "click_requests",
    "count_by_verb_status",
    "encode_fields",
    "fits_layout",
    "identified_loose",
    "identified_strict",
    "identity_disagreement",
    "interaction_fields",
    "interaction_values",
    "is_click",
    "loose_identity",
    "order_by_verb",
    "parse_access_lines",
    "preview_rows",
    "project_interactions",
    "render_csv_rows",
    "strict_identity",
    "tagged_interactions",
    "union_clicks_visits",
    "unparsed_lines",
    "verb_status_report",
]

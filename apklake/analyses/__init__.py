"""Per-release analyses of permissions, URLs, trackers, text and code.

Each module has two layers. ``*_hits`` functions return one narrow row per match without a shuffle, so
studies and streaming jobs build on them. Scans aggregate those rows into one row per release with a hit.
"""

from apklake.analyses.permissions import permission_scan
from apklake.analyses.search import code_scan, text_search
from apklake.analyses.trackers import tracker_class_scan, tracker_domain_scan
from apklake.analyses.urls import url_extraction

__all__ = [
    "code_scan",
    "permission_scan",
    "text_search",
    "tracker_class_scan",
    "tracker_domain_scan",
    "url_extraction",
]

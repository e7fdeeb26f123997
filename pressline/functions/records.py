"""Flat projection of a nested article record.

The flat record is what quarantine, dedupe and ingest reports show: every top-level
scalar, every scalar of ``thread`` prefixed ``thread_`` and every leaf of
``thread.social`` as ``NETWORK_LEAF``.  Struct fields of a NULL struct read as NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOP = [
    ("uuid", "uuid"),
    ("url", "url"),
    ("author", "author"),
    ("title", "title"),
    ("text", "text"),
    ("language", "language"),
    ("published", "published"),
    ("crawled", "crawled"),
    ("ord_in_thread", "ord_in_thread"),
    ("highlightText", "highlight_text"),
    ("highlightTitle", "highlight_title"),
]

_THREAD = [
    "uuid",
    "url",
    "site",
    "site_full",
    "site_section",
    "section_title",
    "site_type",
    "country",
    "title",
    "title_full",
    "main_image",
    "published",
    "domain_rank",
    "participants_count",
    "replies_count",
    "performance_score",
    "spam_score",
]

_SOCIAL = [
    ("facebook", "comments"),
    ("facebook", "likes"),
    ("facebook", "shares"),
    ("gplus", "shares"),
    ("linkedin", "shares"),
    ("pinterest", "shares"),
    ("stumbledupon", "shares"),
    ("vk", "shares"),
]


def social_leaf_columns(prefix: str = "") -> list[Column]:
    """The eight leaves of ``thread.social`` named ``NETWORK_LEAF``."""
    return [F.col(f"{prefix}thread.social.{n}.{leaf}").alias(f"{n}_{leaf}") for n, leaf in _SOCIAL]


def record_columns(prefix: str = "") -> list[Column]:
    """All flat record columns of an article struct (``prefix`` is e.g. ``"rec."``)."""
    top = [F.col(f"{prefix}{src}").alias(dst) for src, dst in _TOP]
    thread = [F.col(f"{prefix}thread.{f}").alias(f"thread_{f}") for f in _THREAD]
    return top + thread + social_leaf_columns(prefix)


RECORD_COLUMN_NAMES = (
    [dst for _, dst in _TOP] + [f"thread_{f}" for f in _THREAD] + [f"{n}_{leaf}" for n, leaf in _SOCIAL]
)

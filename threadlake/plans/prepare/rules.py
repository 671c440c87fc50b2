"""Configuration for the preparation job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

MAX_DEPTH = 5
COMMENT_WINDOW = timedelta(days=2)
COMMUNITY_KEY = "community"


@dataclass(frozen=True)
class Rules:
    """Preparation settings: keep replies down to ``max_depth`` and within ``window`` of their post.

    ``community_key`` is the JSON key that holds a post's embedded community.
    """

    max_depth: int = MAX_DEPTH
    window: timedelta = COMMENT_WINDOW
    community_key: str = COMMUNITY_KEY

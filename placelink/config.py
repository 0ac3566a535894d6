"""Tunable settings of the matching run, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds, limits and switches of one resolution run.

    The defaults reproduce the established rule-based matcher: a finalist is
    accepted at 50 points, 'high' from 70, and a postal-code or city match
    adds 40 or 30 points to the 0-100 name score.
    """

    accept_threshold: float = 50.0
    high_threshold: float = 70.0
    medium_threshold: float = 50.0
    postal_bonus: float = 40.0
    city_bonus: float = 30.0
    # candidate cascade: search hits, shortlist, finalists
    search_limit: int = 250
    shortlist_size: int = 10
    finalist_count: int = 3
    # blocking: tokens in more active registry rows than this are ignored
    max_token_df: int = 100
    # rows per exact sorted-token name that take part in name blocking
    same_name_limit: int = 250
    # opt-in fixes: compare type lists in lower case, pad short postal codes
    fold_type_case: bool = False
    pad_postal: bool = False
    state_name: str = "Puerto Rico"
    link_prefix: str = "https://rcp.estado.pr.gov/en/entity-information?c="
    # a run fails when more than this share of listings has no result
    error_budget: float = 0.05
    # a normalized name with more listings than this is joined in pieces of about this size
    hot_name_rows: int = 50_000


DEFAULT = MatchConfig()

"""Generic DataFrame operators: deduplication, merges, surrogate keys and
summaries.  They take key and column names as arguments and know nothing of
the sales model."""

from ledgerline.operators.dedup import keep_greatest, null_safe_match
from ledgerline.operators.keys import assign_keys, extend_dimension, max_key, max_key_value
from ledgerline.operators.merge import (
    changed_rows,
    distinct_members,
    insert_missing,
    merge_into,
    merge_newest,
    merge_replacing,
    new_members,
    replace_keys,
)
from ledgerline.operators.ranks import rank_within
from ledgerline.operators.summary import distinct_count, latest_rows, preview, splittable, unique_on

__all__ = [
    "assign_keys",
    "changed_rows",
    "distinct_count",
    "distinct_members",
    "extend_dimension",
    "insert_missing",
    "keep_greatest",
    "latest_rows",
    "max_key",
    "max_key_value",
    "merge_into",
    "merge_newest",
    "merge_replacing",
    "new_members",
    "null_safe_match",
    "preview",
    "rank_within",
    "replace_keys",
    "splittable",
    "unique_on",
]

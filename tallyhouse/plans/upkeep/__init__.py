"""Table maintenance: incremental loads, key audits and data repairs."""

from tallyhouse.plans.upkeep.loads import incremental_copy, surrogate_key_assignment
from tallyhouse.plans.upkeep.repairs import (
    dedupe_contacts_by_email,
    key_audit,
    swap_columns,
)

__all__ = [
    "dedupe_contacts_by_email",
    "incremental_copy",
    "key_audit",
    "surrogate_key_assignment",
    "swap_columns",
]

"""Predicates for a firewall rule's action, derived from the suffix of its name."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# The catch-all rule for unsolicited traffic to the gateway itself.
DEFAULT_DROP_POLICY = "WAN_LOCAL-default-D"


def _ends_with(policy_col: str, suffix: str) -> Column:
    return col(policy_col).isNotNull() & col(policy_col).endswith(suffix)


def is_accepted(policy_col: str = "policy") -> Column:
    """Check whether the rule accepted the packet. Never null."""
    return _ends_with(policy_col, "-A")


def is_dropped(policy_col: str = "policy") -> Column:
    """Check whether the rule silently dropped the packet. Never null."""
    return _ends_with(policy_col, "-D")


def is_rejected(policy_col: str = "policy") -> Column:
    """Check whether the rule rejected the packet and notified the sender. Never null."""
    return _ends_with(policy_col, "-R")


def is_blocked(policy_col: str = "policy") -> Column:
    """Check whether the rule dropped or rejected the packet. Never null."""
    return is_dropped(policy_col) | is_rejected(policy_col)

"""Handshake classes of a connection, from its Zeek ``conn_state``.

Two rules say whether a connection was *not* established (a "syn"):

* the exact rule: the state is exactly ``S0`` or ``REJ``; any other state,
  NULL included, counts as established.  The model features use it.
* the substring rule: the state contains ``S0`` or ``REJ`` (so ``RSTOS0`` is
  a syn too); a NULL state is in neither class.  Counts, timelines and the
  flood verdict use it.

Case matters in both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zeek states that mean the handshake never completed.
FAILED_STATES = ("S0", "REJ")


def syn_exact(state: Column) -> Column:
    """True for exactly S0 or REJ, false otherwise (NULL state included)."""
    return F.coalesce(state.isin(*FAILED_STATES), F.lit(False))


def syn_substring(state: Column) -> Column:
    """True when the state contains S0 or REJ, NULL when the state is NULL."""
    cond = state.contains(FAILED_STATES[0])
    for s in FAILED_STATES[1:]:
        cond = cond | state.contains(s)
    return cond


def is_syn(state: Column) -> Column:
    """Not established under the substring rule; never NULL."""
    return F.coalesce(syn_substring(state), F.lit(False))


def is_ack(state: Column) -> Column:
    """Established under the substring rule: a known state with neither marker."""
    return F.coalesce(~syn_substring(state), F.lit(False))

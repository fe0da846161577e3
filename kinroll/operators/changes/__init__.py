"""History-preserving bulk changes.

Every change job takes a DataFrame of requests plus ``as_of`` and returns a
:class:`ChangeResult`: the rewritten tables, one outcome row per request item
and the rejected items.  A rejected item changes nothing and the others
proceed.  Nothing is updated in place: results are written to a new folder.
"""

from kinroll.operators.changes.common import ChangeResult

__all__ = ["ChangeResult"]

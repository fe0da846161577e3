"""kinroll: set-based Spark jobs over a health-insurance enrollment registry.

The registry holds insured people, their households, photos, policies and
coverage, with version history and a region > district > ward > village
location hierarchy.  Every job is a lazy DataFrame plan over whole tables.
"""

from kinroll.sources.registry import Registry, load_registry

__all__ = ["Registry", "load_registry"]

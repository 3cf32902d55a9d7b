"""Every batch job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from wardflow.plans import arrivals, billing, changes, generate, identity, loading, models, planning, quality, reports, visits, workflows

MODULES = (reports, quality, changes, loading, workflows, visits, billing, identity, models, planning, arrivals, generate)


def jobs() -> dict[str, Callable]:
    """Job name to function ``(spark, source, **params)``, for every public job of the plan modules."""
    out: dict[str, Callable] = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "source"):
                    out[name] = fn
    return out

"""Registry of all query functions, keyed by name."""

import inspect

from marketbars.queries import (
    capture,
    companies,
    crypto,
    equities,
    estimates,
    history,
    live,
    loads,
    options,
    quality,
    splits,
)

QUERIES = {
    name: member
    for module in (
        companies,
        loads,
        splits,
        history,
        capture,
        live,
        equities,
        options,
        crypto,
        quality,
        estimates,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

"""All named queries: the public functions of the plan modules that take a session and a folder of tables."""

from __future__ import annotations

import inspect

from eddy.plans import (actions, alerts, ingest, partitions, people, readings, rules, stream_alerts,
                        stream_readings, stream_rules, streams, text)

MODULES = (actions, alerts, ingest, partitions, people, readings, rules, stream_alerts, stream_readings, stream_rules, streams, text)

QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "base_dir"]
}

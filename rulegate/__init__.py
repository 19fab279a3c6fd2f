"""rulegate: validate an event stream against per-organization rules that change over time.

Events name an organization and carry a value. Two configuration feeds give
each organization a closure date (whether it is configured at all) and a list
of allowed values. Each event is judged valid, mismatch, no_rules or
unconfigured and routed to a success or a failure output with the reason.

The same Column expressions run as a point-in-time replay of recorded feeds
(batch), as a check against the latest configuration (batch), and as a
checkpointed Structured Streaming job.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers,
    so pandas UDFs and stateful functions run on executors that do not have the
    package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

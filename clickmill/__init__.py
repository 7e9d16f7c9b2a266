"""Event-log cleaning and analytics on Spark."""

from clickmill.session import build_session, configure

__all__ = ["build_session", "configure"]

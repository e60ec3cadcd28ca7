"""Sources and sinks: study tables, raw phone files, archives and exports."""

from moodscope.sources.store import workspace
from moodscope.sources.tables import Tables

__all__ = ["Tables", "workspace"]

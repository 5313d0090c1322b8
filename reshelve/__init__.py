"""Migrate a library's catalogue, items, patrons and loans to a shared system with Spark."""

from reshelve.config import SITE, Site
from reshelve.session import build_session
from reshelve.sources.delivery import Delivery
from reshelve.storage.scratch import temporary_tables
from reshelve.storage.workspace import Workspace

__all__ = ["SITE", "Delivery", "Site", "Workspace", "build_session", "temporary_tables"]

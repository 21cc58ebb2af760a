"""Spark analytics and workflow jobs for equipment maintenance data.

The data model is seven snapshot tables (departments, teams, users,
team_members, equipment, requests, request_notes) and three change feeds
(stage_moves, request_intake, api_calls).  Everything is expressed with the
DataFrame API so Catalyst plans it and the executors run it; see README.md.
"""

from upkeep.model import Model

__all__ = ["Model"]

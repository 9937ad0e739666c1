"""Convert chat logs with tool calls into ordered, validated, canonical events using only built-in Spark functions."""

from pairsignal.llm.chat.json_schema import violations
from pairsignal.llm.chat.linking import link_tool_calls

__all__ = ["link_tool_calls", "violations"]

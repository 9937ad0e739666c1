"""Early warning pipeline for two-party event data, built on Spark.

Aggregates zipped feed archives into a daily time series per actor pair, derives features and
forward-looking labels, trains boosted trees, and publishes the scores as a watchlist with explanations.
"""

from pairsignal.errors import MissingInputError
from pairsignal.session import build_session
from pairsignal.settings import Lookback

__all__ = ["Lookback", "MissingInputError", "build_session"]

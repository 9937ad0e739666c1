"""Shared CLI options and helpers that build settings from parsed arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Iterable
from datetime import date, datetime, timezone

from pairsignal.designs import CURRENT_SPEC, FEATURE_SPECS, FeatureSpec
from pairsignal.jobs.event_stores import IDS_PER_RANGE
from pairsignal.model.training import Boosting
from pairsignal.plans.catalog import QUERIES
from pairsignal.settings import DEFAULT_ACTORS, Lookback
from pairsignal.sources.archives import FIELD_POSITIONS
from pairsignal.sources.events import EVENT_COLUMNS, ActorSource
from pairsignal.sources.web import FetchPolicy
from pairsignal.streaming import events, feed, signals
from pairsignal.streaming.runner import TriggerConfig

STREAM_READERS = {
    "stream-collect": feed.read_collected_events,
    "stream-overdue": feed.read_overdue_archives,
    "stream-distinct": events.read_distinct_events,
    "stream-rollup": events.read_daily_rollup,
    "stream-pulse": events.read_intraday_pulse,
    "stream-risk": signals.read_latest_risk,
    "stream-labels": signals.read_matured_labels,
}


def _parse_positions(text: str) -> dict[str, int]:
    indices = text.split(",")
    if len(indices) != len(EVENT_COLUMNS) or not all(
        index.isdecimal() for index in indices
    ):
        raise ArgumentTypeError(
            f"give a zero-based field for each of {', '.join(EVENT_COLUMNS)}"
        )
    return dict(zip(EVENT_COLUMNS, map(int, indices)))


def _path_option(help_text: str, required: bool = True) -> dict:
    return {"metavar": "PATH", "required": required, "help": help_text}


def _number_option(default: float, help_text: str) -> dict:
    return {
        "metavar": "N",
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: {default})",
    }


def _date_option(help_text: str, required: bool = False) -> dict:
    return {
        "metavar": "YYYY-MM-DD",
        "type": date.fromisoformat,
        "required": required,
        "help": help_text,
    }


# Each command selects its option groups by name.
OPTION_GROUPS = {
    "period": {
        "--run-date": _date_option("the day of the run (default: today in UTC)"),
        "--days": _number_option(Lookback.days, "how far to look back"),
        "--days-ahead": {
            "metavar": "N",
            "type": int,
            "help": "drop events dated further ahead (default: keep all)",
        },
    },
    "actors": {
        "--actors": {
            "metavar": "CODE",
            "nargs": "+",
            "default": DEFAULT_ACTORS,
            "help": "the codes to watch",
        },
        "--watched": _path_option(
            "a Parquet table with the column actor, instead of --actors", required=False
        ),
    },
    "host": {
        "--manifest-url": {
            "metavar": "URL",
            "required": True,
            "help": "where the feed lists its files",
        },
        "--connections": _number_option(FetchPolicy.connections, "requests in flight"),
        "--timeout": _number_option(
            float(FetchPolicy.timeout_seconds), "seconds to wait for an answer"
        ),
        "--schemes": {
            "nargs": "+",
            "default": FetchPolicy.schemes,
            "help": "the kinds of address to follow",
        },
    },
    "manifest": {"--manifest": _path_option("the feed's manifest")},
    "archives": {"--archives": _path_option("the landed archives")},
    "mirror": {
        "--base-url": {
            "metavar": "URL",
            "help": "the address that a folder of ZIP files mirrors",
        }
    },
    "positions": {
        "--positions": {
            "metavar": "N,N,...",
            "type": _parse_positions,
            "default": FIELD_POSITIONS,
            "help": f"the zero-based fields of {', '.join(EVENT_COLUMNS)}",
        }
    },
    "statuses": {
        "--status-output": _path_option(
            "where to keep each archive's status", required=False
        )
    },
    "events": {
        "--events": _path_option("the raw events"),
        "--no-line-breaks": {
            "action": "store_true",
            "help": "no CSV value has one, so tasks may share a file",
        },
    },
    "id ranges": {
        "--ids-per-range": _number_option(
            IDS_PER_RANGE, "how many consecutive ids share a partition"
        )
    },
    "stream": {
        "stream": {
            "choices": list(STREAM_READERS),
            "help": "the stream that keeps the store",
        }
    },
    "features": {"--features": _path_option("the feature table")},
    "design": {
        "--design": {
            "choices": list(FEATURE_SPECS),
            "default": CURRENT_SPEC.name,
            "help": "the features and label",
        }
    },
    "through": {"--through": _date_option("the last day to learn from", required=True)},
    "thresholds": {
        "--thresholds": _path_option("thresholds saved by the freeze command")
    },
    "optional thresholds": {
        "--thresholds": _path_option(
            "thresholds saved by the freeze command", required=False
        )
    },
    "bundle": {"--bundle": _path_option("the folder of the saved model")},
    "boosting": {
        "--trees": _number_option(Boosting.n_trees, "the number of trees"),
        "--depth": _number_option(Boosting.max_depth, "their greatest depth"),
        "--learning-rate": _number_option(
            Boosting.learning_rate, "the weight of each tree"
        ),
        "--seed": _number_option(Boosting.seed, "the random seed"),
    },
    "as of": {
        "--as-of": _date_option("the day to score (default: the feature table's last)")
    },
    "pair": {
        "--pair": {
            "metavar": "A-B",
            "help": "explain this pair instead of the ten riskiest",
        }
    },
    "output": {"--output": _path_option("the folder to write or replace")},
    "optional output": {
        "--output": _path_option(
            "a folder to write, instead of printing the first rows", required=False
        )
    },
    "stored output": {"--output": _path_option("a folder that a job has written")},
    "store": {
        "--store": _path_option("the folder of the table that is kept up to date")
    },
    "pace": {
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, as in '15 minutes' (default: stop when caught up)",
        },
        "--files-per-batch": {
            "metavar": "N",
            "type": int,
            "help": "the most files in one batch",
        },
    },
    "query": {
        "name": {
            "metavar": "NAME",
            "choices": list(QUERIES),
            "help": "one of %(choices)s",
        },
        "--data-dir": _path_option("the folder of tables"),
    },
}


def add_options(parser: ArgumentParser, groups: Iterable[str]) -> None:
    """Add the options from the given groups to a parser."""
    for group in groups:
        for flag, kwargs in OPTION_GROUPS[group].items():
            parser.add_argument(flag, **kwargs)


def lookback_from_args(args: Namespace) -> Lookback:
    """Build the lookback period from parsed arguments."""
    return Lookback(
        args.run_date or datetime.now(timezone.utc).date(), args.days, args.days_ahead
    )


def actors(args: Namespace) -> ActorSource:
    """Return the ``--watched`` table path if set, otherwise the ``--actors`` codes."""
    return args.watched or args.actors


def design(args: Namespace) -> FeatureSpec:
    """Return the feature spec selected by ``--design``."""
    return FEATURE_SPECS[args.design]


def boosting_from_args(args: Namespace) -> Boosting:
    """Build the boosting hyperparameters from parsed arguments."""
    return Boosting(args.trees, args.depth, args.learning_rate, args.seed)


def trigger_config_from_args(args: Namespace) -> TriggerConfig:
    """Build the streaming trigger configuration from parsed arguments."""
    return TriggerConfig(args.every, args.files_per_batch)

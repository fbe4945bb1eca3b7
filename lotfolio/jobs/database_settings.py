"""Configure JDBC sources and sinks for the nightly run from a TOML file."""

import os
import tomllib
from dataclasses import replace
from pathlib import Path

from lotfolio.jobs.nightly import NightlySettings
from lotfolio.operators.metals import PRICE_KEYS
from lotfolio.operators.valuation import SNAPSHOT_SCHEMA
from lotfolio.schemas import INPUT_SCHEMAS
from lotfolio.sinks.database_table import DatabaseTable
from lotfolio.sources.database import Database, DatabaseTables, TableSource

_OUTPUTS = {
    "snapshot": (SNAPSHOT_SCHEMA, ()),
    "metal_history": (INPUT_SCHEMAS["metal_prices"], PRICE_KEYS),
}


def apply_database_config(
    settings: NightlySettings, config_path: str | Path
) -> NightlySettings:
    """Return a copy of ``settings`` that uses database tables for the inputs and outputs in the config file.

    The file has a JDBC ``url``, optional ``connections`` and ``[options]``, and a section with a
    ``table`` and optional ``columns`` for each ``[inputs.<name>]`` and ``[outputs.<name>]``. An input may
    specify a ``split_by`` column. Options may reference environment variables as ``$NAME``, which keeps
    passwords out of the file.
    """
    config = tomllib.loads(Path(config_path).read_text(encoding="utf-8"))
    inputs = config.pop("inputs", {})
    outputs = config.pop("outputs", {})
    unknown_tables = (inputs.keys() - INPUT_SCHEMAS.keys()) | (
        outputs.keys() - _OUTPUTS.keys()
    )
    if unknown_tables:
        raise ValueError(
            f"{config_path} names unknown tables: {', '.join(sorted(unknown_tables))}"
        )

    options = {
        name: os.path.expandvars(str(value))
        for name, value in config.pop("options", {}).items()
    }
    database = Database(settings.tables.spark, options=options, **config)
    sources = {name: TableSource(**section) for name, section in inputs.items()}
    sinks = {
        name: DatabaseTable(
            database, section["table"], *_OUTPUTS[name], section.get("columns", {})
        )
        for name, section in outputs.items()
    }
    return replace(
        settings, tables=DatabaseTables(database, sources, settings.tables), **sinks
    )

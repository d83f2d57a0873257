"""Tokenize PII in silver, producing shareable lines and a restricted token mapping table."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError
from tallyhouse.functions.tokens import hmac_sha256
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.sources import filesystem, scratch
from tallyhouse.sources.published import Table
from tallyhouse.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.tallyhouse.tokenSecret"


def split_personal_data(
    lines_df: DataFrame,
    secret: bytes,
    shareable: SnapshotTable,
    restricted: Table,
    column: str = "customer_id",
    token_column: str = "customer_token",
) -> DataFrame:
    """Write ``lines_df`` to ``shareable`` with ``column`` replaced by a token, and return the written rows.

    New token mappings are written to ``restricted`` first, so a shared line can always be detokenized. Fails
    before writing anything if ``secret`` does not reproduce the tokens already stored there.
    """
    token = hmac_sha256(
        lines_df.sparkSession, F.col(column).cast("string"), secret
    ).alias(token_column)
    if (
        restricted.exists()
        and not restricted.read().filter(token != F.col(token_column)).isEmpty()
    ):
        raise ConfigError(
            "this secret is not the one that the stored tokens were made with"
        )
    mapping_df = lines_df.select(column).dropna().distinct().select(token, column)
    restricted.replace(
        mapping_df.union(restricted.read()).distinct()
        if restricted.exists()
        else mapping_df
    )
    return shareable.write(
        lines_df.select(
            *(token if name == column else name for name in lines_df.columns)
        )
    ).rows


def restore_personal_data(
    tokenized_df: DataFrame,
    mapping_df: DataFrame,
    column: str = "customer_id",
    token_column: str = "customer_token",
) -> DataFrame:
    """Replace tokens with their original values. Requires access to the restricted token mapping."""
    restored_df = look_up(tokenized_df, Lookup(mapping_df, [token_column]))
    return restored_df.select(
        *(column if name == token_column else name for name in tokenized_df.columns)
    )


def get_or_create_secret(spark: SparkSession, restricted_dir: str) -> bytes:
    """Return the secret from ``spark.tallyhouse.tokenSecret``, falling back to a generated one.

    The generated secret is stored alongside the restricted table with owner-only permissions, so later runs
    produce the same tokens wherever they are launched. Tables created by the same user with the same shared
    root are initialized with the same secret.
    """
    if configured_secret := spark.conf.get(SECRET_SETTING, None):
        return configured_secret.encode()

    def read_or_create(path: str, default_factory: Callable[[], bytes]) -> bytes:
        if not filesystem.exists(spark, path):
            filesystem.create_private_file(spark, path, default_factory())
        return filesystem.read_bytes(spark, path)

    table_secret_path = f"{restricted_dir}/_token_secret"
    user_secret_path = f"{scratch.shared_root(spark)}/tallyhouse/token-secret-{spark.sparkContext.sparkUser()}"
    log.warning(
        "%s is not set; using the generated secret in %s",
        SECRET_SETTING,
        table_secret_path,
    )
    return read_or_create(
        table_secret_path, lambda: read_or_create(user_secret_path, secrets.token_bytes)
    )

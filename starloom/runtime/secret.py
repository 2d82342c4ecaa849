"""The pseudonymization secret. It has no default, as a public one allows dictionary attacks."""

import os

from pyspark.sql import SparkSession

SECRET_SETTING = "spark.starloom.masking.secret"
SECRET_ENV_VAR = "STARLOOM_MASKING_SECRET"


def get_masking_secret(spark: SparkSession) -> str:
    """Return the masking secret from the Spark config, falling back to the environment.

    Spark redacts config values from its logs when the key contains "secret".
    """
    secret = spark.conf.get(SECRET_SETTING, None) or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(
            f"pseudonyms need a secret in {SECRET_SETTING} or ${SECRET_ENV_VAR}"
        )
    return secret

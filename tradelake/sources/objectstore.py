"""Settings that put tables and checkpoints on an S3-compatible object store."""

from __future__ import annotations


def s3a_options(
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
    path_style: bool = True,
    ssl: bool | None = None,
) -> dict[str, str]:
    """``spark.hadoop.fs.s3a.*`` settings for a custom endpoint with path-style access.

    Credentials are optional: when absent, Hadoop's default provider chain supplies them
    (environment, instance profile, ...). Pass the result to ``SparkSession.builder.config``
    together with the ``hadoop-aws`` package.
    """
    prefix = "spark.hadoop.fs.s3a."
    opts = {
        prefix + "impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        prefix + "path.style.access": "true" if path_style else "false",
    }
    if endpoint:
        opts[prefix + "endpoint"] = endpoint
    if ssl is not None:
        opts[prefix + "connection.ssl.enabled"] = "true" if ssl else "false"
    if access_key and secret_key:
        opts[prefix + "access.key"] = access_key
        opts[prefix + "secret.key"] = secret_key
    return opts

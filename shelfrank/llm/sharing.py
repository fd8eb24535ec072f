"""Find keys shared by multiple owners in a single shuffle, salting hot keys to avoid skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, xxhash64

from shelfrank.operators.skew import N_SALTS_COLUMN, HotKeys


def filter_shared_key_rows(
    df: DataFrame, key_col: str, owner_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose ``key_col`` value may also occur with a different ``owner_col`` value.

    Hot keys are salted and always treated as shared; the result is exact for all other keys. Adds ``is_hot`` and
    ``holders``, the key's row count as estimated from the row's own salt bucket.
    """
    hot_keys = HotKeys.find(df, [key_col]) if hot_keys is None else hot_keys
    salt = pmod(xxhash64(*df.columns), col(N_SALTS_COLUMN))
    key_window = (
        Window.partitionBy(key_col, salt) if hot_keys else Window.partitionBy(key_col)
    )
    is_hot = col(N_SALTS_COLUMN) > 1
    is_shared = is_hot | (
        F.min(owner_col).over(key_window) != F.max(owner_col).over(key_window)
    )
    estimated_count = count("*").over(key_window) * col(N_SALTS_COLUMN)
    flagged = hot_keys.mark(df).withColumns(
        {"holders": estimated_count, "is_shared": is_shared}
    )
    return flagged.filter("is_shared").select(
        *df.columns, is_hot.alias("is_hot"), "holders"
    )

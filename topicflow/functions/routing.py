"""Key-suffix routing: the partition is the integer after the key's last dot, modulo N."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def route_by_key_suffix(key: Column, num_partitions: int) -> tuple[Column, Column]:
    """Return (partition, routable) for a text key.

    * no `.` in the key, or its last `.` is the first character: partition 0;
    * otherwise the text after the last dot must be ASCII `[+-]?[0-9]+` that
      fits a signed 32-bit integer, and the partition is its remainder by N
      with the dividend's sign (`a.-5` gives 0);
    * a negative remainder, a bad suffix or a null key is unroutable
      (partition null, routable false).
    """
    if num_partitions <= 0:
        raise ValueError("num_partitions must be positive")
    rev_pos = F.instr(F.reverse(key), ".")
    last_dot = F.length(key) - rev_pos  # 0-based position of the last dot
    suffix = F.substring_index(key, ".", -1)
    numeric = suffix.rlike(r"^[+-]?[0-9]+\z")
    value = F.when(numeric, suffix.try_cast("int"))
    rem = value % F.lit(num_partitions)
    partition = (
        F.when(key.isNull(), F.lit(None).cast("int"))
        .when((rev_pos == 0) | (last_dot == 0), F.lit(0))
        .when(rem >= 0, rem.cast("int"))
    )
    return partition, partition.isNotNull()

from meterlake.session import MIB, cluster_conf


def test_partitions_follow_the_input_volume():
    small = cluster_conf(10 * MIB)
    big = cluster_conf(100 * 1024 * 1024 * MIB)  # 100 TiB
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert big["spark.sql.shuffle.partitions"] == "409600"  # 256 MiB each
    mid = cluster_conf(1024 * 1024 * MIB)  # 1 TiB at 256 MiB each
    assert mid["spark.sql.shuffle.partitions"] == "4096"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"

"""Host-lens jobs: per source host and window features, beacon hunting and gap export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import COMMON_PORTS, FAILED_STATES_HOST, PRIVATE_IPV4
from flowlens.operators.gaps import gap_us, with_previous
from flowlens.operators.grid import assign_windows
from flowlens.operators.host import HOST_BUCKET_US, host_windows
from flowlens.operators.lens import prepare_flows
from flowlens.plans.common import flows_and_grid
from flowlens.plans.sqltext import bounds_cols, grid_ctes, num_sql, ts_sql

HOST_SCALE = "15min"
KEY = ["window", "window_start", "window_end", "host_ip"]


def host_features(spark: SparkSession, data_dir: str, families, columns, scale: str = HOST_SCALE) -> DataFrame:
    """Selected host-lens features of ``flow_log`` at one scale, as ``columns``."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    return host_windows(flows, grid, families=families, label_col=None).select(*columns)


def host_conn_count(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Flows of each source host in every window where it is active."""
    return host_features(spark, data_dir, ["conn_count"], [*KEY, "host_conn_count"], scale)


def host_bytes_sent(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Sum, mean, population deviation and maximum of bytes each host sends per window."""
    return host_features(spark, data_dir, ["bytes_sent"],
                         [*KEY, "host_bytes_sent_sum", "host_bytes_sent_mean", "host_bytes_sent_std",
                          "host_bytes_sent_max"], scale)


def host_bytes_recv(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Sum, mean and population deviation of bytes each host receives per window."""
    return host_features(spark, data_dir, ["bytes_recv"],
                         [*KEY, "host_bytes_recv_sum", "host_bytes_recv_mean", "host_bytes_recv_std"], scale)


def host_upload_ratio(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Bytes sent over bytes received per host and window, an exfiltration signal."""
    return host_features(spark, data_dir, ["upload_ratio"], [*KEY, "host_upload_download_ratio"], scale)


def host_dst_diversity(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Distinct destinations per host and window, absolute and per flow (fan-out)."""
    return host_features(spark, data_dir, ["dst_diversity"],
                         [*KEY, "host_unique_destinations", "host_destination_diversity"], scale)


def host_port_diversity(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Distinct destination ports per host and window, absolute and per flow."""
    return host_features(spark, data_dir, ["port_diversity"],
                         [*KEY, "host_unique_dst_ports", "host_port_diversity"], scale)


def host_protocol_count(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Distinct protocol spellings per host and window (case-sensitive)."""
    return host_features(spark, data_dir, ["protocol_count"], [*KEY, "host_unique_protocols"], scale)


def host_inter_arrival(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Mean, deviation, minimum and maximum gap between a host's consecutive flows per window."""
    return host_features(spark, data_dir, ["inter_arrival"],
                         [*KEY, "host_iat_mean", "host_iat_std", "host_iat_min", "host_iat_max"], scale)


def host_beacon_cv(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Coefficient of variation of a host's gaps per window; low values mean beaconing."""
    return host_features(spark, data_dir, ["beacon_cv"], [*KEY, "host_iat_cv"], scale)


def host_duration(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Mean, deviation and maximum flow duration per host and window."""
    return host_features(spark, data_dir, ["duration"],
                         [*KEY, "host_duration_mean", "host_duration_std", "host_duration_max"], scale)


def host_failed_conns(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Failed connections per host and window, resets by the responder included."""
    return host_features(spark, data_dir, ["failed_conns"], [*KEY, "host_failed_count", "host_failed_ratio"], scale)


def host_state_entropy(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Entropy of the connection-state mix per host and window."""
    return host_features(spark, data_dir, ["state_entropy"], [*KEY, "host_conn_state_entropy"], scale)


def host_protocol_mix(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Shares of TCP, UDP and ICMP among a host's flows with a known protocol per window."""
    return host_features(spark, data_dir, ["protocol_mix"],
                         [*KEY, "host_proto_ratio_tcp", "host_proto_ratio_udp", "host_proto_ratio_icmp"], scale)


def host_top_destination(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Flows to a host's busiest destination per window, and their share."""
    return host_features(spark, data_dir, ["top_destination"], [*KEY, "host_top_dst_count", "host_top_dst_ratio"], scale)


def host_internal_external(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """A host's flows to internal and to external destinations per window."""
    return host_features(spark, data_dir, ["internal_external"],
                         [*KEY, "host_internal_conn_count", "host_external_conn_count", "host_external_ratio"], scale)


def host_common_ports(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Share of a host's flows to well-known ports, and the count of the rest, per window."""
    return host_features(spark, data_dir, ["common_ports"],
                         [*KEY, "host_common_port_ratio", "host_uncommon_port_count"], scale)


def host_port_scan_score(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Share of a host's distinct ports hit only once, when it touches more than ten."""
    return host_features(spark, data_dir, ["port_scan_score"], [*KEY, "host_port_scan_score"], scale)


def host_windows_table(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE,
                       label_col: str = "label") -> DataFrame:
    """The whole host-lens table at one scale: 36 features and the majority label."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    return host_windows(flows, grid, label_col=label_col)


def sensor_host_windows(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Host-lens features of all four sensor feeds, per feed and host, on one shared grid.

    The feeds are mapped to canonical flows and combined; ``source`` names the feed, so a
    host seen by two sensors gets one profile per sensor and no sensor's flows fill
    another's gaps. The grid spans all feeds, so windows line up across them.
    """
    from flowlens.io import read_table
    from flowlens.operators.grid import data_grid, make_scales
    from flowlens.plans.ingest import FEEDS
    from flowlens.sources.unified import unify_flows

    flows = unify_flows({t: read_table(spark, data_dir, t) for t in FEEDS})
    grid = data_grid(flows, make_scales(scale))
    return host_windows(flows, grid, by=("source",))


# Hosts that connect at regular, slow intervals: at least 8 flows in a 15-minute window,
# a mean gap of at least a minute and a coefficient of variation under 0.1.
BEACON_MIN_FLOWS = 8
BEACON_MIN_MEAN_GAP_S = 60.0
BEACON_MAX_CV = 0.1


def beacon_candidates(spark: SparkSession, data_dir: str, scale: str = "15min",
                      min_flows: int = BEACON_MIN_FLOWS, min_mean_gap_s: float = BEACON_MIN_MEAN_GAP_S,
                      max_cv: float = BEACON_MAX_CV) -> DataFrame:
    """Source hosts whose connections are regular and slow within a window: beacon suspects.

    The floor on the mean gap separates slow beacons from fast regular tools such as
    scanners.
    """
    flows, grid = flows_and_grid(spark, data_dir, scale)
    feats = host_windows(flows, grid, families=["conn_count", "inter_arrival", "beacon_cv"], label_col=None)
    return (feats.where((F.col("host_conn_count") >= min_flows) & (F.col("host_iat_mean") >= min_mean_gap_s)
                        & (F.col("host_iat_cv") < max_cv))
            .select("host_ip", "host_conn_count", "host_iat_mean", "host_iat_cv",
                    "window", "window_start", "window_end"))


# Largest share of a window's network volume that still counts as hiding in the traffic.
STEALTH_MAX_SHARE = 0.01


def stealth_beacons(spark: SparkSession, data_dir: str, scale: str = "15min",
                    max_share: float = STEALTH_MAX_SHARE) -> DataFrame:
    """Beacon suspects whose traffic is a negligible share of the network's volume.

    Regular, slow connection gaps (the beacon hunt's thresholds) combined with the
    anomaly differential: the host's bytes over all bytes of the window, at most
    ``max_share``.
    """
    from flowlens.operators.network import network_windows

    flows, grid = flows_and_grid(spark, data_dir, scale)
    hosts = host_windows(flows, grid, families=["conn_count", "inter_arrival", "beacon_cv", "bytes_sent",
                                                "bytes_recv"], label_col=None)
    net = network_windows(spark, flows, grid, families=["orig_bytes", "dst_bytes"], label_col=None).select(
        "window", "window_start", (F.col("orig_bytes_sum") + F.col("dst_bytes_sum")).alias("_net_volume"))
    share = (F.col("host_bytes_sent_sum") + F.col("host_bytes_recv_sum")) / (F.col("_net_volume") + F.lit(1e-9))
    return (hosts.where((F.col("host_conn_count") >= BEACON_MIN_FLOWS)
                        & (F.col("host_iat_mean") >= BEACON_MIN_MEAN_GAP_S) & (F.col("host_iat_cv") < BEACON_MAX_CV))
            .join(net, ["window", "window_start"])
            .withColumn("anomaly_differential", share)
            .where(F.col("anomaly_differential") <= max_share)
            .select("host_ip", "window", "window_start", "window_end", "host_conn_count", "host_iat_mean",
                    "host_iat_cv", "anomaly_differential"))


def beacon_candidates_by_pair(spark: SparkSession, data_dir: str, scale: str = "15min",
                              min_flows: int = BEACON_MIN_FLOWS, min_mean_gap_s: float = BEACON_MIN_MEAN_GAP_S,
                              max_cv: float = BEACON_MAX_CV) -> DataFrame:
    """Beacon suspects per (source, destination) pair and window.

    A beacon on a busy workstation is regular only towards its server; the host's other
    traffic breaks the regularity of its overall gaps. Gaps are taken per pair, with the
    same thresholds as the host hunt.
    """
    flows, grid = flows_and_grid(spark, data_dir, scale)
    pairs = flows.where(F.col("dst_ip").isNotNull())
    feats = host_windows(pairs, grid, families=["conn_count", "inter_arrival", "beacon_cv"], label_col=None,
                         by=("dst_ip",))
    return (feats.where((F.col("host_conn_count") >= min_flows) & (F.col("host_iat_mean") >= min_mean_gap_s)
                        & (F.col("host_iat_cv") < max_cv))
            .select("host_ip", "dst_ip", F.col("host_conn_count").alias("pair_conn_count"),
                    F.col("host_iat_mean").alias("pair_iat_mean"), F.col("host_iat_cv").alias("pair_iat_cv"),
                    "window", "window_start", "window_end"))


def inter_arrival_gaps(spark: SparkSession, data_dir: str, scale: str = HOST_SCALE) -> DataFrame:
    """Each gap between consecutive flows of a source host inside a window, one row per gap."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    prepared = prepare_flows(flows).where(F.col("src_ip").isNotNull())
    if not grid.empty:
        prepared = with_previous(prepared, ["src_ip"], grid.max_size_us, HOST_BUCKET_US)
    else:
        prepared = prepared.withColumn("_prev", F.lit(None).cast("bigint"))
    windowed = assign_windows(prepared, grid).withColumn("_gap", gap_us())
    return (windowed.where(F.col("_gap").isNotNull())
            .select(F.col("src_ip").alias("host_ip"), (F.col("_gap") / 1e6).alias("gap_seconds"),
                    "window", "window_start", "window_end"))


def _host_sql(scale: str) -> str:
    failed = ", ".join(f"'{s}'" for s in FAILED_STATES_HOST)
    common = ", ".join(str(p) for p in COMMON_PORTS)
    ob, db, dur = num_sql("orig_bytes"), num_sql("dst_bytes"), num_sql("duration")
    return f"""WITH {grid_ctes(scale)},
hw AS (SELECT *, us - lag(us) OVER (PARTITION BY "window", k, src_ip ORDER BY us) AS gap
       FROM fw WHERE src_ip IS NOT NULL),
ha AS (
  SELECT "window", k, ws, we, src_ip, count(*) AS n,
    sum({ob}) AS sent_sum, avg({ob}) AS sent_mean, stddev_pop({ob}) AS sent_std, max({ob}) AS sent_max,
    sum({db}) AS recv_sum, avg({db}) AS recv_mean, stddev_pop({db}) AS recv_std,
    count(DISTINCT dst_ip) AS u_dst, count(DISTINCT dst_port) AS u_port, count(DISTINCT protocol) AS u_proto,
    avg(gap) / 1e6 AS iat_mean, stddev_pop(gap) / 1e6 AS iat_std, min(gap) / 1e6 AS iat_min, max(gap) / 1e6 AS iat_max,
    avg({dur}) AS dur_mean, stddev_pop({dur}) AS dur_std, max({dur}) AS dur_max,
    count(*) FILTER (WHERE conn_state IN ({failed})) AS failed,
    count(protocol) AS n_proto,
    count(*) FILTER (WHERE lower(protocol) = 'tcp') AS n_tcp,
    count(*) FILTER (WHERE lower(protocol) = 'udp') AS n_udp,
    count(*) FILTER (WHERE lower(protocol) = 'icmp') AS n_icmp,
    count(*) FILTER (WHERE regexp_matches(dst_ip, '{PRIVATE_IPV4}')) AS internal,
    count(*) FILTER (WHERE dst_port IN ({common})) AS common
  FROM hw GROUP BY ALL
),
st AS (SELECT "window", k, src_ip, conn_state, count(*) AS c FROM hw WHERE conn_state IS NOT NULL GROUP BY ALL),
ent AS (SELECT "window", k, src_ip, -sum(p * log2(p + 1e-9)) AS e
        FROM (SELECT *, c / sum(c) OVER (PARTITION BY "window", k, src_ip) AS p FROM st) GROUP BY ALL),
dc AS (SELECT "window", k, src_ip, dst_ip, count(*) AS c FROM hw WHERE dst_ip IS NOT NULL GROUP BY ALL),
topd AS (SELECT "window", k, src_ip, max(c) AS top FROM dc GROUP BY ALL),
pc AS (SELECT "window", k, src_ip, dst_port, count(*) AS c FROM hw WHERE dst_port IS NOT NULL GROUP BY ALL),
scan AS (SELECT "window", k, src_ip,
                CASE WHEN count(*) > 10 THEN count(*) FILTER (WHERE c = 1) / count(*) END AS score
         FROM pc GROUP BY ALL),
host AS (
  SELECT {bounds_cols()}, ha.src_ip AS host_ip,
    n AS host_conn_count,
    sent_sum AS host_bytes_sent_sum, sent_mean AS host_bytes_sent_mean, sent_std AS host_bytes_sent_std,
    sent_max AS host_bytes_sent_max,
    recv_sum AS host_bytes_recv_sum, recv_mean AS host_bytes_recv_mean, recv_std AS host_bytes_recv_std,
    sent_sum / (recv_sum + 1e-9) AS host_upload_download_ratio,
    u_dst AS host_unique_destinations, u_dst / n AS host_destination_diversity,
    u_port AS host_unique_dst_ports, u_port / n AS host_port_diversity,
    u_proto AS host_unique_protocols,
    iat_mean AS host_iat_mean, iat_std AS host_iat_std, iat_min AS host_iat_min, iat_max AS host_iat_max,
    CASE WHEN iat_mean > 0 THEN iat_std / iat_mean END AS host_iat_cv,
    dur_mean AS host_duration_mean, dur_std AS host_duration_std, dur_max AS host_duration_max,
    failed AS host_failed_count, failed / n AS host_failed_ratio,
    coalesce(ent.e, 0.0) AS host_conn_state_entropy,
    coalesce(n_tcp / nullif(n_proto, 0), 0.0) AS host_proto_ratio_tcp,
    coalesce(n_udp / nullif(n_proto, 0), 0.0) AS host_proto_ratio_udp,
    coalesce(n_icmp / nullif(n_proto, 0), 0.0) AS host_proto_ratio_icmp,
    topd.top AS host_top_dst_count, topd.top / n AS host_top_dst_ratio,
    internal AS host_internal_conn_count, n - internal AS host_external_conn_count,
    (n - internal) / n AS host_external_ratio,
    common / n AS host_common_port_ratio, n - common AS host_uncommon_port_count,
    scan.score AS host_port_scan_score
  FROM ha
  LEFT JOIN ent USING ("window", k, src_ip)
  LEFT JOIN topd USING ("window", k, src_ip)
  LEFT JOIN scan USING ("window", k, src_ip)
)"""


def _host_select(*cols: str, scale: str = HOST_SCALE) -> str:
    return f"{_host_sql(scale)}\nSELECT {', '.join(f'{chr(34)}{c}{chr(34)}' for c in cols)} FROM host"


_K = ("window", "window_start", "window_end", "host_ip")

# Reference SQL (DuckDB) for the host-lens jobs at their default scale.
HOST_CONN_COUNT_SQL = _host_select(*_K, "host_conn_count")
HOST_BYTES_SENT_SQL = _host_select(*_K, "host_bytes_sent_sum", "host_bytes_sent_mean", "host_bytes_sent_std",
                                   "host_bytes_sent_max")
HOST_BYTES_RECV_SQL = _host_select(*_K, "host_bytes_recv_sum", "host_bytes_recv_mean", "host_bytes_recv_std")
HOST_UPLOAD_RATIO_SQL = _host_select(*_K, "host_upload_download_ratio")
HOST_DST_DIVERSITY_SQL = _host_select(*_K, "host_unique_destinations", "host_destination_diversity")
HOST_PORT_DIVERSITY_SQL = _host_select(*_K, "host_unique_dst_ports", "host_port_diversity")
HOST_PROTOCOL_COUNT_SQL = _host_select(*_K, "host_unique_protocols")
HOST_INTER_ARRIVAL_SQL = _host_select(*_K, "host_iat_mean", "host_iat_std", "host_iat_min", "host_iat_max")
HOST_BEACON_CV_SQL = _host_select(*_K, "host_iat_cv")
HOST_DURATION_SQL = _host_select(*_K, "host_duration_mean", "host_duration_std", "host_duration_max")
HOST_FAILED_CONNS_SQL = _host_select(*_K, "host_failed_count", "host_failed_ratio")
HOST_STATE_ENTROPY_SQL = _host_select(*_K, "host_conn_state_entropy")
HOST_PROTOCOL_MIX_SQL = _host_select(*_K, "host_proto_ratio_tcp", "host_proto_ratio_udp", "host_proto_ratio_icmp")
HOST_TOP_DESTINATION_SQL = _host_select(*_K, "host_top_dst_count", "host_top_dst_ratio")
HOST_INTERNAL_EXTERNAL_SQL = _host_select(*_K, "host_internal_conn_count", "host_external_conn_count",
                                          "host_external_ratio")
HOST_COMMON_PORTS_SQL = _host_select(*_K, "host_common_port_ratio", "host_uncommon_port_count")
HOST_PORT_SCAN_SCORE_SQL = _host_select(*_K, "host_port_scan_score")
BEACON_CANDIDATES_SQL = (
    f"{_host_sql('15min')}\nSELECT host_ip, host_conn_count, host_iat_mean, host_iat_cv, "
    f'"window", window_start, window_end FROM host\n'
    f"WHERE host_conn_count >= {BEACON_MIN_FLOWS} AND host_iat_mean >= {BEACON_MIN_MEAN_GAP_S} "
    f"AND host_iat_cv < {BEACON_MAX_CV}")
BEACON_CANDIDATES_BY_PAIR_SQL = f"""WITH {grid_ctes("15min")},
pw AS (SELECT *, us - lag(us) OVER (PARTITION BY "window", k, src_ip, dst_ip ORDER BY us) AS gap
       FROM fw WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL),
pa AS (SELECT "window", k, ws, we, src_ip, dst_ip, count(*) AS n, avg(gap) / 1e6 AS m, stddev_pop(gap) / 1e6 AS sd
       FROM pw GROUP BY ALL)
SELECT src_ip AS host_ip, dst_ip, n AS pair_conn_count, m AS pair_iat_mean, sd / m AS pair_iat_cv, {bounds_cols()}
FROM pa WHERE n >= {BEACON_MIN_FLOWS} AND m >= {BEACON_MIN_MEAN_GAP_S} AND m > 0 AND sd / m < {BEACON_MAX_CV}"""
STEALTH_BEACONS_SQL = f"""{_host_sql("15min")},
net AS (SELECT "window", k, sum({num_sql("orig_bytes")} + {num_sql("dst_bytes")}) AS total FROM fw GROUP BY ALL),
hk AS (SELECT "window", k, ws, src_ip, sum({num_sql("orig_bytes")} + {num_sql("dst_bytes")}) AS vol
       FROM fw WHERE src_ip IS NOT NULL GROUP BY ALL)
SELECT h.host_ip, h."window", h.window_start, h.window_end, h.host_conn_count, h.host_iat_mean, h.host_iat_cv,
  hk.vol / (net.total + 1e-9) AS anomaly_differential
FROM host h
JOIN hk ON hk."window" = h."window" AND {ts_sql("hk.ws")} = h.window_start AND hk.src_ip = h.host_ip
JOIN net ON net."window" = hk."window" AND net.k = hk.k
WHERE h.host_conn_count >= {BEACON_MIN_FLOWS} AND h.host_iat_mean >= {BEACON_MIN_MEAN_GAP_S}
  AND h.host_iat_cv < {BEACON_MAX_CV} AND hk.vol / (net.total + 1e-9) <= {STEALTH_MAX_SHARE}"""
INTER_ARRIVAL_GAPS_SQL = f"""WITH {grid_ctes(HOST_SCALE)},
hw AS (SELECT *, us - lag(us) OVER (PARTITION BY "window", k, src_ip ORDER BY us) AS gap
       FROM fw WHERE src_ip IS NOT NULL)
SELECT src_ip AS host_ip, gap / 1e6 AS gap_seconds, {bounds_cols()} FROM hw WHERE gap IS NOT NULL"""

"""Declared schemas of every source. Nothing is inferred."""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# parts -> rings -> vertices
MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))
# GeoJSON Polygon coordinates: rings -> [lon, lat] pairs
RING_PAIRS = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))

REQUEST_COLUMNS = [
    "notification_number", "reference_number", "creation_timestamp", "completion_timestamp",
    "directorate", "department", "branch", "section", "code_group", "code",
    "cause_code_group", "cause_code", "official_suburb", "latitude", "longitude",
]

REQUESTS = T.StructType([
    T.StructField("notification_number", T.StringType()),
    T.StructField("reference_number", T.LongType()),
    T.StructField("creation_timestamp", T.TimestampType()),
    T.StructField("completion_timestamp", T.TimestampType()),
    T.StructField("directorate", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("code_group", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("cause_code_group", T.StringType()),
    T.StructField("cause_code", T.StringType()),
    T.StructField("official_suburb", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

HEX_PROPERTIES = T.StructType([
    T.StructField("index", T.StringType()),
    T.StructField("centroid_lat", T.DoubleType()),
    T.StructField("centroid_lon", T.DoubleType()),
    T.StructField("resolution", T.IntegerType()),
])

HEX_GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", RING_PAIRS),
])

HEX_FEATURES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("feature_type", T.StringType()),
    T.StructField("properties", HEX_PROPERTIES),
    T.StructField("geometry", HEX_GEOMETRY),
])

# One GeoJSON Feature as written in a FeatureCollection or one per line.
GEOJSON_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("properties", HEX_PROPERTIES),
    T.StructField("geometry", HEX_GEOMETRY),
])

GEOJSON_COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(GEOJSON_FEATURE)),
])

SUBURBS = T.StructType([
    T.StructField("suburb_id", T.LongType()),
    T.StructField("suburb_name", T.StringType()),
    T.StructField("suburb_code", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("geometry", MULTIPOLYGON),
])

WIND_SHEETS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

ROAD_NODES = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

ROAD_EDGES = T.StructType([
    T.StructField("edge_id", T.LongType()),
    T.StructField("src_node", T.LongType()),
    T.StructField("dst_node", T.LongType()),
    T.StructField("travel_seconds", T.IntegerType()),
    T.StructField("length_m", T.DoubleType()),
    T.StructField("road_class", T.StringType()),
])

TABLES = {
    "service_requests": REQUESTS,
    "hex_features": HEX_FEATURES,
    "suburbs": SUBURBS,
    "wind_sheets": WIND_SHEETS,
    "road_nodes": ROAD_NODES,
    "road_edges": ROAD_EDGES,
}

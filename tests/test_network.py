import pytest

from tests.oracle import assert_same
from wayfare.plans import cotravel, network

COTRAVEL = [
    "departure_loads", "top_departures", "departure_codes", "coded_trips", "cotravel_pairs",
    "cotravel_pairs_as_recorded", "top_pairs", "cotravel_edges",
    "cotravel_pairs_by_province",
]
NETWORK = [
    "undirected_edges", "vertex_degrees", "degree_summary", "graph_summary", "graph_density",
    "degree_histogram", "degree_histogram_summary", "cotravel_components", "component_sizes",
    "component_count", "component_size_distribution", "component_stats", "top_components",
    "largest_component_members", "largest_component_trips", "largest_component_routes",
    "largest_component_passengers", "given_graph_edges", "given_graph_components",
    "given_vertex_degrees", "given_graph_summary", "given_component_size_distribution",
    "given_largest_component_routes", "component_routes", "cotravel_clustering", "companion_list_changes",
]
CASES = [(cotravel, n) for n in COTRAVEL] + [(network, n) for n in NETWORK]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_network_query_matches_sql(spark, request, which, module, name):
    data_dir = request.getfixturevalue(which)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, data_dir), data_dir, sql)

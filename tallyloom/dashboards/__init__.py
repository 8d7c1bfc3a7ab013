"""Dashboard datasets: named measures at any grain, hierarchy rollups and drill-through."""

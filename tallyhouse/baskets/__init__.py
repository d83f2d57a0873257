"""Product relationships: market basket analysis and stock code alias resolution."""

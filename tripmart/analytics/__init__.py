"""Reports over the star schema: revenue, demand, routes, maps and the zone network."""

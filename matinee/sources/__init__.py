"""Where rows come from and where they are kept: feeds, landing files and stored tables."""

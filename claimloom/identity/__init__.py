"""Identity resolution: detect people with multiple ids and ids shared by multiple people."""

"""Pattern mining for codes associated with the disease or with each other."""

"""Sources: stored tables read with declared schemas, typed and cleaned."""

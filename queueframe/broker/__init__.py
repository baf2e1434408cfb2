"""Jobs whose tasks talk to a live broker, through a client that the user supplies."""

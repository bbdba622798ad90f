"""Models trained on network traffic. Training and scoring both run as Spark jobs."""

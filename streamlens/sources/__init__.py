"""Reading and writing topics, payload codecs and consumer-group offsets."""

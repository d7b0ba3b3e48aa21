"""Models trained on AIS reports. Feature extraction, training and scoring all run as Spark jobs."""

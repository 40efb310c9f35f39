"""Water quality sensors: publishing, cleaning, archiving and loading a stream of samples."""

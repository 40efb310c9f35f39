from sluicebox.cli import main

main()

from sluicebox.cli import run_module
from sluicebox.llm import commands

run_module(commands)

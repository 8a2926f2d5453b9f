import os
import sys

# the session fixtures are those of the tests beside this folder
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
